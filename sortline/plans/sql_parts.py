"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

They restate the cleaning rules in SQL so that each job's reference SQL can be
written as a few common table expressions over the raw tables.
"""

from __future__ import annotations

from sortline.schema import (
    CLASS_NAMES,
    FEATURES,
    LABEL_TYPOS,
    PLAIN_NUMBER,
    STRIPPED_NUMBER,
    WHITE_SPACE_CLASS,
)

FEATURE_LIST = ", ".join(FEATURES)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def label_sql(expr: str) -> str:
    up = f"upper({strip_sql(expr)})"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LABEL_TYPOS.items())
    return f"(CASE {up} {cases} ELSE {up} END)"


def number_sql(expr: str) -> str:
    t = strip_sql(expr)
    d = f"regexp_replace({t}, '[^0-9.\\-]', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches({d}, '{STRIPPED_NUMBER}') THEN TRY_CAST({d} AS DOUBLE) END)"
    )


def class_code_sql(expr: str) -> str:
    names = ", ".join(f"'{c}'" for c in CLASS_NAMES)
    return f"(list_position([{names}], {expr}) - 1)"


def class_name_sql(expr: str) -> str:
    names = ", ".join(f"'{c}'" for c in CLASS_NAMES)
    return f"([{names}][{expr} + 1])"


SCANS_CTE = "scans AS (SELECT DISTINCT * FROM bean_scans)"

# Row-wise repairs: labels, text numbers, signs, then the two formula fills.
REPAIRED_CTE = f"""parsed AS (
  SELECT row_id, split, lot_code, captured_at, ingested_at,
         CAST(abs(Area) AS DOUBLE) AS Area, Perimeter, MajorAxisLength, MinorAxisLength,
         AspectRation, Eccentricity, CAST(ConvexArea AS DOUBLE) AS ConvexArea, EquivDiameter,
         Extent, {number_sql('Solidity')} AS Solidity, roundness, {number_sql('Compactness')} AS Compactness,
         ShapeFactor1, ShapeFactor2, ShapeFactor3, ShapeFactor4, {label_sql('Class')} AS Class
  FROM scans),
repaired AS (
  SELECT row_id, split, lot_code, captured_at, ingested_at, Area,
         coalesce(Perimeter, CASE WHEN Area IS NOT NULL AND roundness > 0 AND NOT isnan(roundness) THEN sqrt(4 * pi() * Area / roundness) END) AS Perimeter,
         MajorAxisLength, MinorAxisLength, AspectRation, Eccentricity, ConvexArea, EquivDiameter, Extent,
         coalesce(Solidity, CASE WHEN Area IS NOT NULL AND ConvexArea IS NOT NULL AND ConvexArea <> 0 THEN Area / ConvexArea END) AS Solidity,
         roundness, Compactness, ShapeFactor1, ShapeFactor2, ShapeFactor3, ShapeFactor4, Class
  FROM parsed)"""

_MEDIANS = ",\n  ".join(f"median({f}) AS m_{f}" for f in FEATURES)
_FILLED = ",\n  ".join(f"coalesce(r.{f}, m.m_{f}) AS {f}" for f in FEATURES)

CLEAN_CTE = f"""{SCANS_CTE},
{REPAIRED_CTE},
medians AS (SELECT split, {_MEDIANS} FROM repaired GROUP BY split),
clean AS (
  SELECT r.row_id, r.split, {_FILLED}, r.Class
  FROM repaired r JOIN medians m USING (split))"""

_TUPLE_EQ = " AND ".join(f"o.{f} IS NOT DISTINCT FROM t.{f}" for f in FEATURES)
_TUPLE_EQ_LABEL = _TUPLE_EQ.replace("o.", "a.").replace("t.", "b.") + " AND a.Class IS NOT DISTINCT FROM b.Class"

PREPARED_CTE = f"""{CLEAN_CTE},
train_kept AS (
  SELECT * FROM clean WHERE split = 'train'
  QUALIFY row_number() OVER (PARTITION BY {FEATURE_LIST}, Class ORDER BY row_id) = 1),
others AS (SELECT * FROM clean WHERE split <> 'train'),
leaks AS (
  SELECT o.row_id FROM others o
  WHERE EXISTS (SELECT 1 FROM train_kept t WHERE {_TUPLE_EQ})),
prepared AS (
  SELECT * FROM train_kept
  UNION ALL
  SELECT * FROM others WHERE row_id NOT IN (SELECT row_id FROM leaks))"""

TUPLE_EQ = _TUPLE_EQ
TUPLE_EQ_LABEL = _TUPLE_EQ_LABEL
