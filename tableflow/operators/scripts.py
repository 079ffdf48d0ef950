"""Episode script files: six comma-separated fields per line, quotes ordinary characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.functions import positional_fields, split_fields

# Field names of a script line, in line order.
SCRIPT_FIELDS = ("index", "season", "episode", "episode_name", "actor_name", "line")

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def integer_text(c: Column | str) -> Column:
    """The text as an int when it is an integer ('01' is 1), NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def script_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Six positional string fields per line; a CR at the end stays in the last field."""
    parts = split_fields(F.col(line_col), ",")
    return lines.select(*keep, *positional_fields(parts, list(SCRIPT_FIELDS)))


def episode_line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Spoken lines per (season, episode, speaker) across all files, repeats counted.

    Lines whose season or episode is not an integer (headers, empty lines) drop out. A
    speaker holding a large share of the lines is collapsed by partial aggregation before
    the shuffle.
    """
    fields = script_fields(lines, line_col)
    return (
        fields.select(
            integer_text("season").alias("season"),
            integer_text("episode").alias("episode"),
            "actor_name",
        )
        .where(F.col("season").isNotNull() & F.col("episode").isNotNull())
        .groupBy("season", "episode", "actor_name")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def first_matching_file(lines: DataFrame, word: str, path_col: str = "path") -> DataFrame:
    """One row holding the smallest top-level path (no '/') that contains ``word``.

    The result of a global aggregate has at most one row, which makes it safe to broadcast.
    """
    p = F.col(path_col)
    return (
        lines.where(~p.contains("/") & p.contains(word))
        .agg(F.min(p).alias(path_col))
        .where(F.col(path_col).isNotNull())
    )


def episode_lines(
    lines: DataFrame,
    word: str = "Rick",
    season: int = 1,
    episode: int = 1,
    line_col: str = "line",
    path_col: str = "path",
) -> DataFrame:
    """The lines of one season and episode from the first top-level file matching ``word``."""
    chosen = first_matching_file(lines, word, path_col)
    picked = lines.join(F.broadcast(chosen), path_col, "left_semi")
    return script_fields(picked, line_col).where(
        (integer_text("season") == season) & (integer_text("episode") == episode)
    )
