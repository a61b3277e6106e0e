"""Split large CSV files on record boundaries, following the quoting rules of Spark's parser.

A quote starts a quoted field only as the field's first character. Inside it, a doubled quote is an
escaped quote and a single one ends the quoting. Any other quote, as in ``5" wound``, is a literal.

Whether a line ends inside quotes depends on whether it starts inside them. Blocks are therefore
evaluated in parallel for both initial states, and their results are then combined in file order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bounceback.sources.lines import add_file_metadata, numbered_lines
from bounceback.sources.scratch import materialize, new_temp_path
from bounceback.sources.sizing import broadcast_if_fits

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_LAST_FIELD_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}'
)

_BLOCK_KEY = ["file_name", "block"]


def ends_inside_quotes(line: Column, begins_inside: bool = False) -> Column:
    """Return whether a line ends inside a quoted field that continues on the next line."""
    text = F.concat(F.lit('"'), line) if begins_inside else line
    has_unclosed_field = text.rlike(rf"{_UNCLOSED_LAST_FIELD_PATTERN}\z")
    return F.when(line.contains('"'), has_unclosed_field).otherwise(begins_inside)


def is_line_splittable(spark: SparkSession, path: str, line_sep: str) -> bool:
    """Return whether Spark would parse the same records with ``multiLine`` disabled.

    Besides breaking up multiline fields, single-line mode drops whitespace-only lines and the
    carriage return after text that follows a closing quote.
    """
    line_break_pattern = (
        rf'\r(?!\z)|{_UNCLOSED_LAST_FIELD_PATTERN}"[^\r]'
        if line_sep == "\r\n"
        else r"[\r\n]"
    )
    line = F.col("value")
    needs_multiline = ends_inside_quotes(line) | line.rlike(
        rf"{line_break_pattern}|\A(?!\r\z)[\x00- ]+\z"
    )
    return spark.read.text(path, lineSep=line_sep[-1]).where(needs_multiline).isEmpty()


def split_on_record_boundaries(spark: SparkSession, path: str, line_sep: str) -> str:
    """Rewrite CSV files as headerless part files of complete records and return their directory.

    Each task writes the records contained in its blocks. Only the lines of records that span a
    block boundary are shuffled. ``line_sep`` is the last character of the line terminator.
    """
    output_dir = new_temp_path(spark)
    line_no = F.col("line_no")
    with numbered_lines(
        add_file_metadata(spark.read.text(path, lineSep=line_sep), path)
    ) as lines:
        headers = lines.where(line_no == 1).select(F.btrim("line_text", F.lit("\r")))
        if headers.distinct().count() > 1:
            raise ValueError(f"The files in {path} have different headers")
        boundary_record_start = F.when(
            line_no <= F.col("head_end"), F.col("head_start")
        ).when(line_no >= F.col("tail_start"), F.col("tail_start"))
        boundaries = materialize(_find_boundary_records(lines))
        if unclosed := boundaries.where("is_unclosed").first():
            raise ValueError(
                f"A quoted field is never closed in {path}/{unclosed.file_name}"
            )
        data_lines = lines.where(line_no > 1).join(
            broadcast_if_fits(boundaries), _BLOCK_KEY
        )
        data_lines = data_lines.withColumn("straddler", boundary_record_start)
        boundary_lines = (
            data_lines.where("straddler is not null")
            .repartition("file_name", "straddler")
            .sortWithinPartitions("file_name", "line_no")
        )
        for df in (data_lines.where("straddler is null"), boundary_lines):
            writer = (
                df.select("line_text")
                .write.mode("append")
                .option("maxRecordsPerFile", 0)
            )
            writer.text(output_dir, lineSep=line_sep)
    return output_dir


def _find_boundary_records(lines: DataFrame) -> DataFrame:
    """Find the records, if any, that cross each block's boundaries.

    A record continued from an earlier block starts at line ``head_start`` and covers this block up
    to ``head_end``. A record still open at the end of the block starts at ``tail_start``.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    transitions = lines.select(
        *_BLOCK_KEY,
        line_no,
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(text, begins_inside=True).alias("from_inside"),
    ).where(from_outside | ~from_inside)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(line_no)
    block_states = (
        _propagate_quote_state(transitions, block_window)
        .withColumn(
            "opens_outside",
            from_outside & ~F.lag(from_outside, 1, False).over(block_window),
        )
        .withColumn(
            "opens_inside",
            from_inside & ~F.lag(from_inside, 1, True).over(block_window),
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max_by(from_outside, line_no).alias("from_outside"),
            F.max_by(from_inside, line_no).alias("from_inside"),
            F.max(F.when(F.col("opens_outside"), line_no)).alias(
                "last_opening_outside"
            ),
            F.max(F.when(F.col("opens_inside"), line_no)).alias("last_opening_inside"),
            F.min(F.when(~from_inside, line_no)).alias("first_closing"),
        )
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(F.max(line_no).alias("last_line"))
    blocks = blocks.join(block_states, _BLOCK_KEY, "left")
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    begins_inside = F.col("begins_inside")
    last_opening_line = F.expr(
        "if(begins_inside, last_opening_inside, last_opening_outside)"
    )
    return (
        _propagate_quote_state(
            blocks.fillna({"from_outside": False, "from_inside": True}), file_window
        )
        .withColumn("begins_inside", F.lag(from_outside, 1, False).over(file_window))
        .select(
            *_BLOCK_KEY,
            F.max(last_opening_line).over(preceding_window).alias("head_start"),
            F.when(begins_inside, F.coalesce("first_closing", "last_line")).alias(
                "head_end"
            ),
            F.when(from_outside, last_opening_line).alias("tail_start"),
            (from_outside & F.lead("block").over(file_window).isNull()).alias(
                "is_unclosed"
            ),
        )
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row end states ``from_outside`` and ``from_inside`` with cumulative ones.

    Each transition either resets the quote state to a constant, preserves it or toggles it. The
    result therefore depends only on the last reset and the parity of the toggles since then.
    """
    from_outside, from_inside, is_odd = map(
        F.col, ("from_outside", "from_inside", "is_odd")
    )
    toggle_count = F.count_if(from_outside & ~from_inside).over(window)
    parity_adjusted_reset = F.when(from_outside == from_inside, from_outside != is_odd)
    last_reset = F.last(parity_adjusted_reset, ignorenulls=True).over(window)
    end_states = {
        "from_outside": F.coalesce(last_reset, F.lit(False)) != is_odd,
        "from_inside": F.coalesce(last_reset, F.lit(True)) != is_odd,
    }
    return transitions.withColumn("is_odd", toggle_count % 2 == 1).withColumns(
        end_states
    )
