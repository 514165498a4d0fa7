"""Search index over show titles, built with the caller's own code for three of its steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import WORD_PATTERN
from tidepool.operators import extend
from tidepool.session import run_folder
from tidepool.sources.tables import read_back, read_table

DELIVERY_ROWS = 500


def clean_title(show_name: str) -> str:
    """The name in lower case without spaces at either end."""
    return show_name.strip(" ").lower()


def title_terms(title: str) -> list[str]:
    """The words of a title."""
    return regex.findall(WORD_PATTERN, title)


def keep_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Deliver to nowhere but the index itself."""
    return rows


def search_index(
    viewing: DataFrame,
    clean: Callable[[str], str] = clean_title,
    split: Callable[[str], Iterable[str]] = title_terms,
    deliver: Callable[[pd.DataFrame], pd.DataFrame] = keep_rows,
) -> DataFrame:
    """One row per term and title with the number of viewers of that title.

    ``clean`` turns a show name into a title, ``split`` a title into terms, and
    ``deliver`` takes at most DELIVERY_ROWS index rows at a time and returns
    those it delivered.  A batch is delivered again if its task is retried.
    """
    names = viewing.where("show_name is not null").select("id", "show_name").distinct()
    titles = names.withColumn("title", extend.map_values(lambda n: n.map(clean), "string", "show_name"))
    watched = titles.groupBy("title").agg(F.count_distinct("id").alias("viewers"))
    schema = "term string, title string, viewers long"
    index = extend.flat_map(watched, lambda row: ({**row, "term": term} for term in dict.fromkeys(split(row["title"]))), schema)
    return extend.map_batches(index, deliver, schema, DELIVERY_ROWS)


def show_search_index(
    spark: SparkSession,
    base_dir: str,
    clean: Callable[[str], str] = clean_title,
    split: Callable[[str], Iterable[str]] = title_terms,
    deliver: Callable[[pd.DataFrame], pd.DataFrame] = keep_rows,
) -> DataFrame:
    """Build and store the index over the ``viewing`` table; later reads deliver nothing again."""
    index = search_index(read_table(spark, base_dir, "viewing", "id", "show_name"), clean, split, deliver)
    folder = run_folder(spark, "show_search_index")
    index.write.parquet(folder)
    return read_back(index, folder)


SEARCH_INDEX_SQL = """
WITH titles AS (SELECT id, lower(trim(show_name, ' ')) AS title FROM viewing),
terms AS (SELECT id, title, unnest(list_distinct(regexp_extract_all(title, '[\\p{L}\\p{N}_'']+'))) AS term FROM titles)
SELECT term, title, count(DISTINCT id) AS viewers FROM terms GROUP BY ALL
"""
