"""Shows with a like audience, from everything that viewers have watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def also_watched(viewing: DataFrame, k: int = 10) -> DataFrame:
    """For each show the ``k`` others that share the largest part of its audience.

    The similarity of two shows is the share of viewers of either who watched
    both.  Ties go to more common viewers, then to the first name.
    """
    audience = viewing.select("id", F.lower(F.trim("show_name")).alias("show")).distinct()
    viewers = audience.groupBy("show").agg(F.count("*").alias("viewers"))
    # Every pair that a viewer makes is counted before it is shuffled; a viewer of very many shows is split by the join.
    pairs = audience.join(audience.withColumnRenamed("show", "other_show"), "id").where("show < other_show")
    common = pairs.groupBy("show", "other_show").agg(F.count("*").alias("common_viewers"))
    both = common.unionByName(common.select(F.col("other_show").alias("show"), F.col("show").alias("other_show"), "common_viewers"))
    sized = both.join(viewers, "show").join(viewers.select(F.col("show").alias("other_show"), F.col("viewers").alias("others")), "other_show")
    alike = F.col("common_viewers") / (F.col("viewers") + F.col("others") - F.col("common_viewers"))
    order = Window.partitionBy("show").orderBy(F.desc("similarity"), F.desc("common_viewers"), "other_show")
    ranked = sized.withColumn("similarity", alike).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("show", "rank", "other_show", "common_viewers", "similarity")


def show_also_watched(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten shows most alike in audience to each show of the viewing table."""
    return also_watched(read_table(spark, sf_dir, "viewing", "id", "show_name"), k)


ALSO_WATCHED_SQL = """
WITH a AS (SELECT DISTINCT id, lower(trim(show_name, ' ')) AS title FROM viewing),
v AS (SELECT title, count(*) AS n FROM a GROUP BY title),
p AS (SELECT x.title, y.title AS other_show, count(*) AS common FROM a x JOIN a y ON x.id = y.id AND x.title <> y.title GROUP BY ALL),
s AS (SELECT p.*, common / (v.n + w.n - common) AS similarity FROM p JOIN v ON v.title = p.title JOIN v w ON w.title = p.other_show)
SELECT title AS "show", CAST(row_number() OVER (PARTITION BY title ORDER BY similarity DESC, common DESC, other_show) AS INTEGER) AS rank,
       other_show, common AS common_viewers, similarity
FROM s QUALIFY rank <= 10
"""
