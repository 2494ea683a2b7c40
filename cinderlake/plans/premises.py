"""Reports on inspected premises: which accounts share a building, how far the next hydrant is, and where none is in reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.text import control_trim, normalize_address
from cinderlake.operators.cleaning import inspection_fields
from cinderlake.operators.graph import connected_components
from cinderlake.operators.nearest import nearest_distance
from cinderlake.plans.catalog import FireData
from cinderlake.session import work_dir

#: Side of the squares that gaps are made of, in millionths of a degree.
GAP_SQUARE = 2_000
_DECIMAL = r"^[\x00-\x20]*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?[\x00-\x20]*\z"


def inspected_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: its accounts and last inspection, to find those that have gone long without one.

    Accounts belong together if they share a building number, or both address and postcode, directly
    or through other accounts. Every account is linked to the first one with the same number or address,
    not to all of them, so a number that most accounts share costs one link for each, and one that no
    other account has costs none.
    """
    work_dir(spark)
    raw = FireData(spark, data_dir).raw.inspection_raw.filter(~F.coalesce(F.col("alpha").startswith("alpha"), F.lit(False)))
    number, postcode, address = control_trim(F.col("bin")), control_trim(F.col("postcode")), normalize_address(F.col("premise_address"))
    names = F.array(F.when(number != "", F.concat(F.lit("1"), number)),
                    F.when((address != "") & (postcode != ""), F.concat(F.lit("2"), postcode, F.lit("\n"), address)))
    named = raw.select("acct_id", F.explode(names).alias("name")).filter("name IS NOT NULL")
    shared = named.groupBy("name").agg(F.min("acct_id").alias("first"), F.max("acct_id").alias("last")).filter("first < last")
    groups = connected_components(named.join(shared, "name").select("acct_id", "first"))
    kept, (insp_date, *_) = inspection_fields()
    accounts = raw.groupBy(F.col("acct_id").alias("node")).agg(F.max(F.when(kept, insp_date)).alias("last_inspection"))
    return accounts.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("building_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.max("last_inspection").alias("last_inspection"))


def nearest_hydrant_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from each inspected premise to its nearest hydrant, to find premises without one in reach."""
    data = FireData(spark, data_dir)
    degrees = {name: F.when(F.col(name).rlike(_DECIMAL), F.trim(name).try_cast("double")) for name in ("latitude", "longitude")}
    premises = (data.raw.inspection_raw.select("acct_id", *[value.alias(name) for name, value in degrees.items()])
                .filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).distinct())
    hydrants = data.clean_hydrants.filter(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    found = nearest_distance(premises.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")), hydrants)
    return premises.join(found.withColumnsRenamed({"lon": "longitude", "lat": "latitude"}), ["longitude", "latitude"], "left").select(
        "acct_id", "latitude", "longitude", "distance_m")


def hydrant_gaps(spark: SparkSession, data_dir: str, reach: float = 150) -> DataFrame:
    """Connected areas of premises without a hydrant within ``reach`` metres, to plan where new ones are needed.

    The map is cut into squares; those with such premises form one gap if they touch along a side, in
    chains of any length. Premises are summed up per square before the squares are linked.
    """
    work_dir(spark)
    row, column = (F.floor(F.round(F.col(name) * 1_000_000) / GAP_SQUARE) for name in ("latitude", "longitude"))
    unserved = nearest_hydrant_by_premise(spark, data_dir).filter((F.col("distance_m") > reach) | F.col("distance_m").isNull())
    squares = unserved.groupBy(F.struct(row.alias("row"), column.alias("column")).alias("node")).agg(
        F.count(F.lit(1)).alias("premises"), F.max("distance_m").alias("farthest_m")).checkpoint()
    next_to = [F.struct((F.col("node.row") + down).alias("row"), (F.col("node.column") + 1 - down).alias("column")) for down in (0, 1)]
    links = squares.select("node", F.explode(F.array(*next_to)).alias("other")).join(
        squares.select(F.col("node").alias("other")), "other", "left_semi")
    groups = connected_components(links.select("node", "other"))
    return squares.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("first")).agg(
        F.count(F.lit(1)).alias("squares"), F.sum("premises").alias("premises"), F.max("farthest_m").alias("farthest_m")).select(
        F.col("first.row").alias("first_row"), F.col("first.column").alias("first_column"), "squares", "premises", "farthest_m")
