"""Online retail invoice line analysis: cleaning, order patterns and time to repurchase."""
