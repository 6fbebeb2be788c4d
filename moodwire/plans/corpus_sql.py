"""DuckDB reference SQL for the corpus label queries."""

BINARY_LABELS = """
    SELECT line_id, post_id, text, (label <> 0)::INT AS is_positive, (label = 0)::INT AS is_negative
    FROM train_posts WHERE label <> 2
"""

EVALUATION_LABELS = """
    SELECT line_id, label // 2 AS sentiment,
           (label = 4)::INT AS positive_vs_rest, (label <> 0)::INT AS rest_vs_negative
    FROM test_posts WHERE label IN (0, 2, 4)
"""

LABEL_COUNTS_SQL = """
    SELECT corpus, label, count(*) AS n_rows, count(DISTINCT post_id) AS n_post_ids,
           count(text) AS n_texts, count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS share
    FROM (SELECT 'train' AS corpus, * FROM train_posts UNION ALL SELECT 'test', * FROM test_posts)
    GROUP BY corpus, label
"""

BENCHMARK_SAMPLE = """
    WITH drawn AS (
        SELECT *, ('0x' || md5(line_id::VARCHAR)[:8])::BIGINT::HUGEINT
                  * greatest(count(*) OVER (), 65000) AS ticket
        FROM train_posts)
    SELECT line_id, if(ticket < 60000 * 4294967296, 'train', 'test') AS split, label, text
    FROM drawn WHERE ticket < 65000 * 4294967296
"""
