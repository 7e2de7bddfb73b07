"""What customers buy next: sequences of product categories that many persons buy one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.joins import join_per_key
from martlake.operators.sales import dated_lines
from martlake.session import cut_lineage


def purchase_steps(items: DataFrame, purchases: DataFrame, buyers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(person, sequence): for every person the sorted English categories of each purchase day, in order of days.

    Repeated categories of a day count once, so a sequence is bounded by the
    calendar and the number of categories, however much a person buys. Lines
    without a day, a person or a category are left out.
    """
    people = buyers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("person"))
    category = dim_products.groupBy("product_id").agg(F.min("product_category_name_english").alias("category"))
    lines = join_per_key(join_per_key(dated_lines(items, purchases), people, "customer_id"), category, "product_id")
    bought = lines.where("person IS NOT NULL AND sold_on IS NOT NULL AND category IS NOT NULL").select("person", "sold_on", "category").distinct()
    days = bought.groupBy("person", "sold_on").agg(F.array_sort(F.collect_list("category")).alias("step"))
    in_order = F.array_sort(F.collect_list(F.struct("sold_on", "step")))
    return days.groupBy("person").agg(F.transform(in_order, lambda day: day.step).alias("sequence"))


def purchase_sequences(steps: DataFrame, least_share: float = 0.0005, longest: int = 5) -> DataFrame:
    """(sequence, persons, follow_share) of the sequences of two or more purchase days that at least ``least_share`` of all persons went through.

    A person went through a sequence who bought all categories of its first
    step on one day, all of its second on a later day, and so on, whatever else
    was bought. ``follow_share`` is the share of those who went through all steps but the last
    and then made it too. ``longest`` limits the categories in a sequence.
    """
    steps = cut_lineage(steps)
    if steps.isEmpty():
        return steps.select("sequence", F.lit(0).cast("long").alias("persons"), F.lit(0.0).alias("follow_share"))
    found = cut_lineage(PrefixSpan(minSupport=least_share, maxPatternLength=longest).findFrequentSequentialPatterns(steps))
    # whoever went through a sequence also went through its beginning, so that is found as well
    beginning = found.select(F.col("sequence").alias("before"), F.col("freq").alias("persons_before"))
    longer = found.where(F.size("sequence") > 1).withColumn("before", F.slice("sequence", F.lit(1), F.size("sequence") - 1))
    return longer.join(beginning, "before").select("sequence", F.col("freq").alias("persons"), (F.col("freq") / F.col("persons_before")).alias("follow_share"))


# Expected-result SQL (DuckDB) over silver tables and gold dimensions under their names: sequences of two single categories.
CATEGORY_PAIRS_SQL = """
WITH bought AS (
  SELECT DISTINCT person, sold_on, category FROM clean_order_items
  JOIN (SELECT order_id, min(order_purchase_timestamp) AS sold_on, min(customer_id) AS customer_id FROM purchases GROUP BY 1) USING (order_id)
  JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM buyers GROUP BY 1) USING (customer_id)
  JOIN (SELECT product_id, min(product_category_name_english) AS category FROM dim_product GROUP BY 1) USING (product_id)
  WHERE person IS NOT NULL AND sold_on IS NOT NULL AND category IS NOT NULL)
SELECT a.category AS first, b.category AS next, count(DISTINCT person) AS persons,
       count(DISTINCT person) / (SELECT count(DISTINCT person) FROM bought c WHERE c.category = a.category) AS follow_share
FROM bought a JOIN bought b USING (person) WHERE a.sold_on < b.sold_on GROUP BY 1, 2
HAVING count(DISTINCT person) >= (SELECT ceil(count(DISTINCT person) * 0.0005) FROM bought)
"""
