"""Run a job with `python -m cohortlens`, or by passing this file to `spark-submit`."""

from cohortlens.cli import main

if __name__ == "__main__":
    main()
