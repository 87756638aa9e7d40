"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference queries favour clarity over scalability. They import only column names from the
library, so the tests compare two independent implementations.
"""

from txnrisk.schemas import EXTERNAL_COLUMN_NAMES, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
ALL_FEATURES_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURES)

TIER_OF_PROBABILITY = """
CASE WHEN probability >= 0.8 THEN 'HIGH RISK' WHEN probability >= 0.5 THEN 'MEDIUM RISK'
     WHEN probability IS NOT NULL THEN 'NORMAL' END"""

TIER_BY_RULE = """
CASE WHEN class_label = 1 THEN 'HIGH RISK' WHEN amount > 800 THEN 'MEDIUM RISK' ELSE 'NORMAL' END"""

PROBABILITY_BY_RULE = """
CASE WHEN class_label = 1 THEN 0.95 + least(amount / 50000, 0.04)
     WHEN amount > 800 THEN 0.55 + least(amount / 10000, 0.2)
     WHEN isinf(time_s) THEN 0.01
     ELSE 0.01 + (time_s - 100 * floor(time_s / 100)) / 1000 END"""

TIER_COUNTS = """
count(*) AS total_alerts,
count(*) FILTER (risk_level = 'HIGH RISK') AS high_alerts,
count(*) FILTER (risk_level = 'MEDIUM RISK') AS medium_alerts"""

_JSON_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_MESSAGE_VALUES = ",\n".join(
    f"CASE WHEN json_type(doc, '$.{key}') IN {_JSON_NUMBER_TYPES} "
    f"THEN try_cast(doc ->> '$.{key}' AS DOUBLE) END AS {name}, "
    f"coalesce(json_type(doc, '$.{key}') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'), false) "
    f"AS {name}_is_no_number"
    for name, key in EXTERNAL_COLUMN_NAMES.items()
)

# All messages with their unquoted numeric fields. ``doc`` is null unless it is a JSON object.
PARSED_MESSAGES = f"""(
SELECT *, {_MESSAGE_VALUES}
FROM (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM txn_messages)
))"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts(is_fraud: str, is_flagged: str) -> str:
    """Build aggregate expressions for the four confusion matrix counts."""
    return f"""
    count(*) FILTER ({is_fraud} AND {is_flagged}) AS tp,
    count(*) FILTER (NOT {is_fraud} AND NOT {is_flagged}) AS tn,
    count(*) FILTER (NOT {is_fraud} AND {is_flagged}) AS fp,
    count(*) FILTER ({is_fraud} AND NOT {is_flagged}) AS fn"""


def scored_by_rule(relation: str, is_present: str = "isfinite") -> str:
    """Build a subquery that fills inputs failing ``is_present`` with 0 and applies the rule."""
    filled_cols = ", ".join(
        f"CASE WHEN {is_present}({name}::DOUBLE) THEN {name} ELSE 0 END AS {name}"
        for name in ("time_s", "amount", "class_label")
    )
    return f"""(
    SELECT *, {TIER_BY_RULE} AS risk_level, {PROBABILITY_BY_RULE} AS probability,
           (class_label = 1 OR amount > 800)::INT AS prediction
    FROM (SELECT * REPLACE ({filled_cols}) FROM {relation}))"""


def forest_traversal_cte(relation: str, key: str) -> str:
    """Build a ``WITH`` clause that traverses the forest for rows whose features are all finite.

    The ``walk`` CTE lists every node each row visits. ``credited`` is the parent node's split
    feature and ``gain`` is the change in fraud rate from the parent.
    """
    return f"""
    WITH RECURSIVE nodes AS (
        SELECT tree_id, node_no, feature_name, split_at,
               fraud_weight / (valid_weight + fraud_weight) AS share,
               feature_name IS NULL OR split_at IS NULL AS is_leaf,
               list_position({FEATURE_NAMES}, feature_name) AS feature_no
        FROM forest_nodes
    ), complete AS MATERIALIZED (
        SELECT *, [{FEATURE_LIST}] AS features FROM {relation} WHERE {ALL_FEATURES_FINITE}
    ), walk AS (
        SELECT {key}, nodes.*, NULL::VARCHAR AS credited, 0::DOUBLE AS gain
        FROM (SELECT {key}, 1 AS node_no FROM complete) JOIN nodes USING (node_no)
        UNION ALL
        SELECT {key}, child.*, walk.feature_name, child.share - walk.share
        FROM walk JOIN complete USING ({key})
        JOIN nodes child ON child.tree_id = walk.tree_id AND child.node_no =
            2 * walk.node_no + (complete.features[walk.feature_no] > walk.split_at)::INT
        WHERE NOT walk.is_leaf
    ), chances AS (
        SELECT {key}, avg(share) AS probability FROM walk WHERE is_leaf GROUP BY {key}
    )"""


def scored_by_forest(relation: str, key: str) -> str:
    """Build a subquery that scores rows whose features are all finite with the stored forest."""
    return f"""({forest_traversal_cte(relation, key)}
    SELECT *, (probability > 0.5)::INT AS prediction, {TIER_OF_PROBABILITY} AS risk_level
    FROM complete JOIN chances USING ({key}))"""


_RULE_ACCEPTED_MESSAGES = f"""(
SELECT * FROM {PARSED_MESSAGES}
WHERE doc IS NOT NULL
  AND NOT (time_s_is_no_number OR amount_is_no_number OR class_label_is_no_number))"""

RULE_SCORED_MESSAGES = scored_by_rule(_RULE_ACCEPTED_MESSAGES, is_present="NOT isnan")
