"""Summary statistics for the scrapes and the fetch log, computed with bounded-size sketches."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from cornerwise.operators.pages import page_kind
from cornerwise.operators.skew import coalesce_for_sketching
from cornerwise.sources.folders import materialize

# Log2 of the hashes a theta sketch retains. Counts are exact up to that size, with about 0.8% error above it.
DISTINCT_SKETCH_BITS = 14
SKETCHES_PER_UNION = 1_000


def estimate_active_fighters(scrapes: DataFrame) -> DataFrame:
    """Estimate distinct fighters and bouts per weight class and quarter (`level` 2), per class (1) and overall (0).

    The scrapes are scanned once; higher rollup levels union the sketches of the lowest. A theta sketch
    depends only on the set of URLs, so order and duplicates do not affect it. Sketches from adjacent
    input partitions are merged first, so that no task receives one from every partition.
    """
    corners = scrapes.selectExpr(
        f"spark_partition_id() DIV {SKETCHES_PER_UNION} AS splits",
        "nullif(weight_class, '') AS weight_class",
        "trunc(date(scraped_at), 'quarter') AS quarter",
        "stack(2, red_url, fight_url, blue_url, NULL) AS (fighters, bouts)",
    )
    sketch_columns = ("fighters", "bouts")
    # Theta sketches ignore empty strings, so append a suffix to every URL.
    partial_sketches = corners.groupBy("weight_class", "quarter", "splits").agg(
        count("bouts").alias("row_count"),
        *(
            theta_sketch_agg(concat(name, lit("/")), DISTINCT_SKETCH_BITS).alias(name)
            for name in sketch_columns
        ),
    )
    estimates = partial_sketches.rollup("weight_class", "quarter").agg(
        expr("2 - bit_count(grouping_id()) AS level"),
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
                name
            )
            for name in sketch_columns
        ),
    )
    return estimates.select(
        "level", "weight_class", "quarter", "row_count", *sketch_columns
    )


def find_most_fetched_urls(
    fetches: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return the URLs that account for more than `1 / inverse_support` of the rows in the fetch log.

    A frequent-items sketch first selects at most `2 * inverse_support` candidates, with no false negatives.
    Only the candidates are then counted, so the long tail of URLs is never shuffled.
    """
    urls = fetches.select("url")
    scan_metrics = Observation()
    sketch = (
        coalesce_for_sketching(urls)
        .observe(scan_metrics, count("*").alias("rows"))
        .freqItems(["url"], 1 / (2 * inverse_support))
    )
    candidates = materialize(sketch.selectExpr("explode(url_freqItems) AS url"))
    total_rows = scan_metrics.get["rows"]
    counts = urls.join(broadcast(candidates), "url", "left_semi").groupBy("url").count()
    return counts.filter(col("count") * inverse_support > total_rows).select(
        "url",
        page_kind().alias("kind"),
        col("count").alias("estimated_rows"),
        lit(total_rows).cast("bigint").alias("total_rows"),
    )
