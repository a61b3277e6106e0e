"""Small synthetic DataFrames for testing the corpus operators."""

from pyspark.sql import functions as F

from bounceback.sources.tables import create_small_df

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMN_NAMES = """
    a.b carried count draw family first fit host key length offset overlap part piece position rank
    row rule score sequence_id set shard size start text_hash toxic vector verdict votes _drawn
""".split()

BLANK_TEXTS = [None, "", " \t\n"]


def table(spark, rows, **columns):
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = {
        name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in columns
    }
    return (
        create_small_df(spark, rows, columns).repartition(2).withColumns(extra_columns)
    )


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return table(spark, zip(ids, texts, strict=True), doc_id="bigint", text="string")


def evaluate_column(spark, column, texts):
    """Evaluate a column expression on each text and return the results in input order."""
    rows = documents(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def to_sorted_tuples(rows):
    """Convert a DataFrame or list of rows to tuples, sorted by ``repr`` to allow for nulls."""
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=repr
    )
