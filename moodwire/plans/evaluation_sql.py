"""DuckDB reference SQL for the queries on holdout scores."""

_SCORES = """
    scores AS (
        SELECT *, CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability)
                       THEN (probability > 0.33)::INT + (probability > 0.66)::INT END AS predicted
        FROM holdout_scores),
    usable AS (
        SELECT *, label // 2 AS actual FROM scores WHERE label IN (0, 2, 4) AND predicted >= 0)
"""


def _auc_ctes(tasks: str) -> str:
    """Build rank-sum AUC CTEs for tasks given as (name, positive labels, negative labels)."""
    return f"""
        tasks(task, upper_labels, lower_labels) AS (VALUES {tasks}),
        ranked AS (
            SELECT model_name, task, list_contains(upper_labels, label) AS is_upper,
                   rank() OVER (PARTITION BY model_name, task ORDER BY probability)
                   + (count(*) OVER (PARTITION BY model_name, task, probability) - 1) / 2 AS place
            FROM usable JOIN tasks ON list_contains(upper_labels || lower_labels, label)),
        questions AS (
            SELECT DISTINCT model_name, unnest((SELECT list(task) FROM tasks)) AS task FROM scores),
        areas AS (
            SELECT model_name, task,
                   count(*) FILTER (is_upper) AS n_upper, count(*) FILTER (NOT is_upper) AS n_lower,
                   (sum(place) FILTER (is_upper) - n_upper * (n_upper + 1) / 2)
                       / nullif(n_upper * n_lower, 0) AS auc
            FROM questions LEFT JOIN ranked USING (model_name, task) GROUP BY model_name, task)
    """


_ONE_VS_REST = "('positive_vs_rest', [4], [0, 2]), ('rest_vs_negative', [2, 4], [0])"
_VS_NEUTRAL = "('positive_vs_neutral', [4], [2]), ('neutral_vs_negative', [2], [0])"

THREE_CLASS_LABELS = f"""
    WITH {_SCORES}
    SELECT post_id, model_name, label, predicted AS sentiment,
           ['-', '0', '+'][predicted + 1] AS symbol
    FROM scores
"""

ROC_CURVE = f"""
    WITH {_SCORES},
    sided AS (
        SELECT model_name, probability, unnest(['positive_vs_rest', 'rest_vs_negative']) AS task,
               unnest([label = 4, label <> 0]) AS is_upper
        FROM usable)
    SELECT DISTINCT model_name, task, probability AS threshold,
           count(*) FILTER (is_upper) OVER so_far AS true_positives,
           count(*) FILTER (NOT is_upper) OVER so_far AS false_positives,
           true_positives / nullif(count(*) FILTER (is_upper) OVER whole, 0) AS tpr,
           false_positives / nullif(count(*) FILTER (NOT is_upper) OVER whole, 0) AS fpr
    FROM sided
    WINDOW whole AS (PARTITION BY model_name, task), so_far AS (whole ORDER BY probability DESC)
"""

MODEL_AUC_RANKING = f"""
    WITH {_SCORES}, {_auc_ctes("('polarity', [4], [0])")}
    SELECT model_name, n_upper AS n_positive, n_lower AS n_negative, auc,
           row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name)::INT AS auc_rank
    FROM areas
"""

AUC_AGAINST_NEUTRAL = f"""
    WITH {_SCORES}, {_auc_ctes(f"{_VS_NEUTRAL}, {_ONE_VS_REST}")} SELECT * FROM areas
"""

CONFUSION_MATRIX = f"""
    WITH {_SCORES}
    SELECT model_name, true_label,
           count(*) FILTER (actual = true_label AND predicted = 0) AS as_negative,
           count(*) FILTER (actual = true_label AND predicted = 1) AS as_neutral,
           count(*) FILTER (actual = true_label AND predicted = 2) AS as_positive,
           count(*) FILTER (actual = true_label) AS n_posts
    FROM (SELECT *, unnest([0, 1, 2]) AS true_label FROM usable) GROUP BY ALL
"""

CLASS_METRICS = f"""
    WITH {_SCORES}
    SELECT model_name, sentiment,
           count(*) FILTER (actual = sentiment) AS n_true,
           count(*) FILTER (predicted = sentiment) AS n_predicted,
           count(*) FILTER (actual = sentiment AND predicted = sentiment) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS class_precision,
           n_correct / nullif(n_true, 0) AS class_recall,
           2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
    FROM (SELECT *, unnest([0, 1, 2]) AS sentiment FROM usable) GROUP BY model_name, sentiment
"""

THRESHOLD_SWEEP = f"""
    WITH {_SCORES},
    by_percent AS (SELECT *, unnest(range(1, 100))::INT AS pct FROM usable),
    up_to AS (
        SELECT model_name, class, pct,
               count(*) FILTER (probability <= pct / 100) AS n_all,
               count(*) FILTER (probability <= pct / 100 AND actual = class) AS n_own,
               count(*) AS n_rows, count(*) FILTER (actual = class) AS n_true
        FROM (SELECT *, unnest([0, 1, 2]) AS class FROM by_percent) GROUP BY ALL),
    classes AS (
        SELECT model_name, low.pct AS low_pct, high.pct AS high_pct, low.n_rows, low.n_true,
               [low.n_own, high.n_own - low.n_own, low.n_true - high.n_own][class + 1] AS correct,
               [low.n_all, high.n_all - low.n_all, low.n_rows - high.n_all][class + 1] AS predicted
        FROM up_to low JOIN up_to high USING (model_name, class) WHERE low.pct < high.pct)
    SELECT model_name, low_pct, high_pct, sum(correct)::BIGINT AS n_correct,
           n_correct / max(n_rows) AS accuracy,
           avg(coalesce(2 * correct / nullif(n_true + predicted, 0), 0)) AS macro_f1
    FROM classes GROUP BY model_name, low_pct, high_pct
"""

BEST_THRESHOLDS = f"""
    SELECT * FROM ({THRESHOLD_SWEEP})
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY macro_f1::DECIMAL(13, 12) DESC, low_pct, high_pct) = 1
"""
