"""Group related stays into episodes of care and readmission chains."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, READMISSION_DAYS
from bounceback.functions.numbers import as_flag
from bounceback.functions.times import DAY, micros_between
from bounceback.operators.admissions import label_readmissions, within_days
from bounceback.operators.ordered import (
    OrderedGroups,
    after,
    exclusive,
    inclusive,
    whole,
)
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize


def _filter_valid_stays(admissions: DataFrame) -> DataFrame:
    valid_df = admissions.where(F.col("admit_time") <= F.col("discharge_time"))
    return valid_df.select(KEY, "patient_id", "admit_time", "discharge_time")


def build_care_episodes(
    admissions: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Merge a patient's overlapping or adjacent stays into episodes and label their readmissions.

    Stays with a missing or reversed interval are ignored. A stay starts a new episode if all
    earlier stays ended before it. Each episode's end is read from the first stay of the next one.
    """
    stays = OrderedGroups.of(
        _filter_valid_stays(admissions), ["patient_id"], ["admit_time", KEY]
    )
    episode_starts = (
        stays.with_columns(
            position=inclusive(F.sum, F.lit(1)),
            occupied_until=exclusive(F.max, "discharge_time"),
            all_stays=whole(F.sum, F.lit(1)),
            last_discharge=whole(F.max, "discharge_time"),
        )
        .where(
            F.col("occupied_until").isNull()
            | (F.col("occupied_until") < F.col("admit_time"))
        )
        .with_columns(
            next=after(F.min, F.struct("position", "admit_time", "occupied_until"))
        )
        .rows()
    )
    end_position = F.coalesce("next.position", F.col("all_stays") + 1)
    return episode_starts.select(
        "patient_id",
        F.col("admit_time").alias("episode_start"),
        F.coalesce("next.occupied_until", "last_discharge").alias("episode_stop"),
        F.col(KEY).alias("first_encounter_id"),
        (end_position - F.col("position")).alias("n_admissions"),
        as_flag(within_days("next.occupied_until", "next.admit_time", days)).alias(
            LABEL
        ),
    )


def build_readmission_chains(
    admissions: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Resolve each stay to the last stay in its readmission chain, for chains of any length.

    A *link* holds the stay ``reached`` so far and the hop count (``moves``). It is open until it
    reaches the last stay, which sets its ``end_time``. Links are first resolved within each Arrow
    batch, which handles nearly all patients without a shuffle. The targets of the remaining open
    links are resolved by pointer jumping: each self-join doubles the distance covered.
    """
    is_readmitted = F.col(LABEL) == 1
    initial_links = label_readmissions(
        _filter_valid_stays(admissions), days, [KEY]
    ).select(
        KEY,
        "admit_time",
        F.when(is_readmitted, F.col("next_encounter_id"))
        .otherwise(F.col(KEY))
        .alias("reached"),
        F.col(LABEL).cast("bigint").alias("moves"),
        F.when(~is_readmitted, F.col("discharge_time")).alias("end_time"),
    )
    links = materialize(
        initial_links.mapInArrow(_resolve_links_in_batches, initial_links.schema)
    )
    if not _open(links).isEmpty():
        target_ids = _open(links).select(F.col("reached").alias(KEY)).distinct()
        target_links = materialize(links.join(target_ids, KEY, "left_semi"))
        while not _open(target_links).isEmpty():
            target_links = materialize(_extend_links(target_links, target_links))
        links = _extend_links(links, target_links)
    return links.select(
        KEY,
        F.col("reached").alias("last_encounter_id"),
        F.col("moves").alias("n_readmissions"),
        (micros_between("admit_time", "end_time") / DAY).alias("chain_days"),
    )


def _open(links: DataFrame) -> DataFrame:
    return links.where(F.col("end_time").isNull())


def _extend_links(links: DataFrame, target_links: DataFrame) -> DataFrame:
    """Extend each open link by joining it to the link of its target stay."""
    next_links = target_links.selectExpr(
        f"{KEY} AS reached", "struct(reached, moves, end_time) AS onward"
    )
    extended_links = (
        salted_join(_open(links), next_links, ["reached"], spread=[KEY])
        .withColumn("moves", F.col("moves") + F.col("onward.moves"))
        .select(KEY, "admit_time", "onward.reached", "moves", "onward.end_time")
    )
    return links.where(F.col("end_time").isNotNull()).unionByName(extended_links)


def _resolve_links_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extend single-hop links until they reach the end of the chain or point outside the batch."""
    for links in batches:
        row_indices = np.arange(links.num_rows)
        target_indices = (
            pc.index_in(links["reached"], links[KEY]).fill_null(-1).to_numpy()
        )
        pointers = np.where(target_indices < 0, row_indices, target_indices)
        hops = (pointers != row_indices).astype(np.int64)
        while (pointers[pointers] != pointers).any():
            hops = hops + hops[pointers]
            pointers = pointers[pointers]
        last_links = links.take(pointers)
        total_hops = pc.add(last_links["moves"], hops)
        yield pa.record_batch(
            [
                links[KEY],
                links["admit_time"],
                last_links["reached"],
                total_hops,
                last_links["end_time"],
            ],
            schema=links.schema,
        )
