"""Which ads lead to purchases: each purchase counts for the ad its buyer clicked last.

Only clicks within the daily spam cap count, and repeated rows of the
behaviour log are one purchase. A click is credited for a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import SECONDS_PER_DAY, ratio, ws_trim
from eventlens.operators.sequence import overlapping_blocks
from eventlens.plans.ads import _NUMBERED_SQL, capped_clicks
from eventlens.sources.tables import read_table


def last_click_purchases(clicks: DataFrame, purchases: DataFrame, within_s: int = SECONDS_PER_DAY) -> DataFrame:
    """Clicks and credited purchases of every clicked ad.

    A purchase is credited to the same user's latest click that is not after
    it and at most ``within_s`` seconds older; in one second the highest
    ``seq`` is the latest. Each user's clicks and purchases are first reduced
    to one row per second, so no block of time holds more rows than seconds.
    """
    clicked = clicks.groupBy("user_id", "epoch_s").agg(F.max_by("ad_id", "seq").alias("ad_id"), F.lit(0).cast("long").alias("buys"))
    bought = purchases.groupBy("user_id", "epoch_s").agg(F.lit(None).cast("long").alias("ad_id"), F.count("*").alias("buys"))
    seconds = clicked.unionByName(bought).groupBy("user_id", "epoch_s").agg(F.max("ad_id").alias("ad_id"), F.sum("buys").alias("buys"))
    click = F.when(F.col("ad_id").isNotNull(), F.struct("ad_id", "epoch_s"))
    so_far = Window.partitionBy("user_id", "block").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, 0)
    credited = (overlapping_blocks(seconds, "epoch_s", within_s, before=within_s)
                .select("inside", "buys", "epoch_s", F.last(click, ignorenulls=True).over(so_far).alias("click"))
                .where(F.col("inside") & (F.col("buys") > 0) & (F.col("epoch_s") - F.col("click.epoch_s") <= within_s))
                .groupBy("click.ad_id").agg(F.sum("buys").alias("purchases")))
    ads = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    purchases_of_ad = F.coalesce("purchases", F.lit(0).cast("long"))
    return ads.join(credited, "ad_id", "left").select(
        "ad_id", "clicks", purchases_of_ad.alias("purchases"), ratio(purchases_of_ad, "clicks").alias("purchases_per_click"))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, purchases and purchases per click of every ad."""
    purchases = read_table(spark, data_dir, "user_behavior").where(ws_trim("behavior") == "buy").dropDuplicates()
    return last_click_purchases(capped_clicks(read_table(spark, data_dir, "ad_clicks")), purchases)


AD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH {_NUMBERED_SQL},
c AS (SELECT * FROM numbered WHERE pos <= 100),
b AS (SELECT DISTINCT * FROM user_behavior WHERE trim(behavior, ' \t\n\r') = 'buy'),
p AS (SELECT row_number() OVER () AS purchase, user_id, epoch_s FROM b),
m AS (SELECT purchase, ad_id FROM p JOIN c ON p.user_id = c.user_id AND p.epoch_s - c.epoch_s BETWEEN 0 AND 86400
      QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY c.epoch_s DESC, c.seq DESC) = 1),
n AS (SELECT ad_id, count(*) AS purchases FROM m GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(max(purchases), 0) AS purchases, coalesce(max(purchases), 0) / count(*) AS purchases_per_click
FROM c LEFT JOIN n USING (ad_id) GROUP BY ad_id
"""
