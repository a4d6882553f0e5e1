"""DuckDB reference SQL used by the tests to verify each gene query."""

_VALID_READS = """
    SELECT DISTINCT read_id, sample_id, regexp_extract(v_call, '^[^*,]*') AS v_gene,
                    regexp_extract(j_call, '^[^*,]*') AS j_gene
    FROM gene_reads WHERE v_gene <> '' AND j_gene <> ''
"""

PAIR_FREQUENCIES = (
    f"SELECT v_gene, j_gene, count(*) AS read_count FROM ({_VALID_READS}) GROUP BY ALL"
)

PAIR_REPORT = f"""
    SELECT row_number() OVER (ORDER BY read_count DESC, v_gene, j_gene)::INT AS place, *,
           read_count / sum(read_count) OVER () AS share
    FROM ({PAIR_FREQUENCIES}) QUALIFY place <= 20
"""

PAIRS_BY_SAMPLE = f"""
    SELECT sample_id,
           row_number() OVER (PARTITION BY sample_id ORDER BY count(*) DESC, v_gene, j_gene)::INT
               AS place,
           v_gene, j_gene, count(*) AS read_count,
           count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS share
    FROM ({_VALID_READS}) GROUP BY sample_id, v_gene, j_gene QUALIFY place <= 5
"""
