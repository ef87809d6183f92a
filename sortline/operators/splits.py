"""Duplicates within train and leakage from train into validation and test.

Rows are compared on their real cleaned values, null equal to null, never on a
hash of them (a hash that skips nulls would make shifted rows collide).

* Grouping on the full tuple is one aggregation with map-side combine, so a
  tuple repeated a billion times is collapsed before the shuffle.
* Leakage is a left semi/anti join of val and test against the distinct train
  feature tuples. The distinct step bounds the build side by the number of
  distinct tuples; AQE broadcasts it when it turns out small and splits skewed
  probe partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortline.schema import FEATURES, LABEL


def duplicate_groups(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, row_id: str = "row_id") -> DataFrame:
    """Groups of train rows equal in every feature and the label.

    One row per tuple with ``first_row_id``, ``n`` and the tuple itself.
    """
    cols = list(features) + [label]
    return train.groupBy(*cols).agg(F.min(row_id).alias("first_row_id"), F.count("*").alias("n"))


def duplicate_count(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Train rows minus distinct (features, label) tuples, as one row."""
    groups = duplicate_groups(train, features, label)
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def dedup_rows(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, row_id: str = "row_id") -> DataFrame:
    """Keep the smallest row_id of each group of repeated train rows.

    The kept ids come from the grouping; joining them back on the unique
    row_id carries the other columns along.
    """
    keep = duplicate_groups(train, features, label, row_id).select(F.col("first_row_id").alias(row_id))
    return train.join(keep, row_id, "left_semi")


def group_members(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, row_id: str = "row_id") -> DataFrame:
    """Each group of two or more repeated train rows with all its member ids.

    Only rows of repeating groups are tagged and listed, so the lists hold the
    copies of one measurement tuple and nothing else.
    """
    cols = list(features) + [label]
    groups = duplicate_groups(train, features, label, row_id).where(F.col("n") >= 2)
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "first_row_id", "n")
    tagged = train.join(g, [train[c].eqNullSafe(g[f"_g_{c}"]) for c in cols])
    return tagged.groupBy("first_row_id", "n", train[label]).agg(
        F.sort_array(F.collect_list(row_id)).alias("row_ids")
    ).select("first_row_id", "n", "row_ids", label)


def train_tuples(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct feature tuples of the train rows."""
    return train.select(*features).distinct()


def _leak_condition(rows: DataFrame, tuples: DataFrame, features: Sequence[str]):
    return [rows[c].eqNullSafe(tuples[c]) for c in features]


def leaked_rows(rows: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features equal, null-safe, those of some train row."""
    tuples = train_tuples(train, features)
    return rows.join(tuples, _leak_condition(rows, tuples, features), "left_semi")


def remove_leaks(rows: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features occur in no train row; repeats among them stay."""
    tuples = train_tuples(train, features)
    return rows.join(tuples, _leak_condition(rows, tuples, features), "left_anti")


def leak_counts(rows: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES, split: str = "split") -> DataFrame:
    """Per split of ``rows``: how many rows leak and how many there are."""
    tuples = train_tuples(train, features).withColumn("_hit", F.lit(True))
    flagged = rows.join(tuples, _leak_condition(rows, tuples, features), "left")
    return flagged.groupBy(split).agg(
        F.count_if(F.col("_hit").isNotNull()).cast("long").alias("leaked"),
        F.count("*").cast("long").alias("rows"),
    )


def label_conflicts(rows: DataFrame, train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, row_id: str = "row_id", split: str = "split") -> DataFrame:
    """Leaked rows whose label differs from every train label of their tuple.

    Train labels are first reduced to the distinct labels per tuple (at most
    the number of classes), so the join never multiplies a hot tuple's rows. A
    tuple whose train rows have no label at all gives an empty list.
    """
    tuple_labels = train.groupBy(*features).agg(F.array_sort(F.collect_set(label)).alias("train_classes"))
    probe = rows.where(F.col(label).isNotNull()).select(row_id, split, label, *features)
    joined = probe.join(tuple_labels, [probe[c].eqNullSafe(tuple_labels[c]) for c in features])
    return joined.where(~F.array_contains("train_classes", F.col(label))).select(
        probe[row_id], probe[split], probe[label], "train_classes"
    )


def prepare(cleaned: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, split: str = "split") -> DataFrame:
    """Deduplicate train and drop val/test rows that leak from train.

    Val and test are neither deduplicated nor compared with each other.
    """
    train = cleaned.where(F.col(split) == "train")
    others = cleaned.where(F.col(split) != "train")
    kept_train = dedup_rows(train, features, label)
    kept_others = remove_leaks(others, kept_train, features)
    return kept_train.unionByName(kept_others)
