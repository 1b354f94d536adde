"""DuckDB reference SQL for the queries in `scores`."""

SCORES_WITH_CLASSES = "(SELECT DISTINCT * FROM holdout_scores WHERE winner_encoded IN (0, 1) AND predicted IN (0, 1))"
_SCORES_WITH_PROBABILITY = """(
    SELECT DISTINCT * FROM holdout_scores
    WHERE winner_encoded IN (0, 1) AND NOT isnan(red_probability) AND red_probability BETWEEN 0 AND 1
)"""
_CLASSES = f"(SELECT DISTINCT model_name, unnest([winner_encoded, predicted]) AS class FROM {SCORES_WITH_CLASSES})"

MODEL_ACCURACY = f"""
SELECT model_name, if(grouping(weight_class) = 1, 'all', 'class') AS scope, weight_class,
       count(*) AS scores, count(*) FILTER (predicted = winner_encoded) AS correct, correct / scores AS accuracy,
       greatest(avg(winner_encoded), avg(1 - winner_encoded)) AS majority_accuracy
FROM {SCORES_WITH_CLASSES} GROUP BY GROUPING SETS ((model_name), (model_name, weight_class))
"""

CONFUSION_MATRIX = f"""
SELECT truth.model_name, truth.class AS actual, guess.class AS predicted, (
    SELECT count(*) FROM {SCORES_WITH_CLASSES} score
    WHERE score.model_name = truth.model_name AND score.winner_encoded = truth.class AND score.predicted = guess.class
) AS scores
FROM {_CLASSES} truth JOIN {_CLASSES} guess USING (model_name)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (predicted = class AND winner_encoded = class) AS hits,
           count(*) FILTER (winner_encoded = class) AS support,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM {_CLASSES} JOIN {SCORES_WITH_CLASSES} USING (model_name) GROUP BY model_name, class
)
SELECT model_name, class::VARCHAR AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
"""

PROBABILITY_METRICS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY red_probability)
              + (count(*) OVER (PARTITION BY model_name, red_probability) - 1) / 2 AS mid_rank
    FROM {_SCORES_WITH_PROBABILITY}
)
SELECT model_name, count(*) AS scores,
       avg(-ln(greatest(if(winner_encoded = 1, red_probability, 1 - red_probability), 1e-15))) AS log_loss,
       avg((red_probability - winner_encoded) ** 2) AS brier,
       (avg(mid_rank) FILTER (winner_encoded = 1) - (sum(winner_encoded) + 1) / 2)
           / nullif(sum(1 - winner_encoded), 0) AS auc
FROM ranked GROUP BY model_name
"""

BEST_THRESHOLDS = f"""
SELECT model_name, count(*) AS scores, threshold,
       avg(((red_probability > threshold) = (winner_encoded = 1))::INT) AS accuracy,
       avg(((red_probability > 0.5) = (winner_encoded = 1))::INT) AS accuracy_at_half
FROM {_SCORES_WITH_PROBABILITY}
JOIN (SELECT DISTINCT model_name, unnest([red_probability, -1]) AS threshold FROM {_SCORES_WITH_PROBABILITY}) USING (model_name)
GROUP BY model_name, threshold
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, threshold) = 1
"""

CALIBRATION_TABLE = f"""
SELECT model_name, least(floor(red_probability * 10), 9)::INT AS band, count(*) AS scores,
       avg(red_probability) AS mean_probability, avg(winner_encoded) AS red_win_rate
FROM {_SCORES_WITH_PROBABILITY} GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH verdicts AS (
    SELECT model_name, fight_url, predicted = winner_encoded AS hit FROM {SCORES_WITH_CLASSES}
    QUALIFY row_number() OVER (PARTITION BY model_name, fight_url ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT one.model_name AS first_model, other.model_name AS second_model, count(*) AS bouts,
       count(*) FILTER (one.hit AND other.hit) AS both_right,
       count(*) FILTER (one.hit AND NOT other.hit) AS only_first_right,
       count(*) FILTER (NOT one.hit AND other.hit) AS only_second_right,
       count(*) FILTER (NOT one.hit AND NOT other.hit) AS both_wrong,
       (only_first_right - only_second_right) ** 2 / nullif(only_first_right + only_second_right, 0) AS chi_square
FROM verdicts one JOIN verdicts other ON one.fight_url = other.fight_url AND one.model_name < other.model_name
GROUP BY 1, 2
"""
