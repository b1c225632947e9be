"""Entity resolution across the mapped dam layer, the dam register and the planned dams list.

Nearby mapped points are clustered into one dam. Planned dams, then register entries, are linked to an existing dam
when the name match is unambiguous and no attributes conflict. Unmatched records form new dams, grouped with
non-conflicting records of the same name. Ambiguous records stay separate, favouring duplicates over false merges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    when,
)

from weirworks.functions.geometry import is_valid_lon_lat
from weirworks.functions.planar import METRES_PER_DEGREE
from weirworks.functions.text import folded_key, clean_text
from weirworks.functions.values import positive_or_null
from weirworks.operators.drainage import trace_downstream
from weirworks.operators.frames import union_all, union_labelled
from weirworks.operators.fuzzy import find_closest_names, min_over_similar_names
from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.proximity import cluster_by_distance
from weirworks.operators.spatial import with_coordinates
from weirworks.plans.linkage.matching import DUPLICATE_DISTANCE_M
from weirworks.plans.quality.contents import PLAUSIBLE_YEARS
from weirworks.plans.tidy.register import parse_entries
from weirworks.session import run_concurrently
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import read_dams, read_table
from weirworks.storage import materialize, resolve_output_folder

Pair = tuple[str, str]

MAPPED = "barriers"
REGISTERED = "register_rows"
PLANNED = "planned_dams"

# Sources for each attribute, highest priority first. Within a source, the most recently updated record is used.
SOURCE_PRIORITY = {
    "dam_name": (MAPPED, PLANNED, REGISTERED),
    "country": (MAPPED, PLANNED, REGISTERED),
    "river": (MAPPED, REGISTERED),
    "year": (MAPPED, REGISTERED, PLANNED),
    "height_m": (MAPPED, REGISTERED),
    "capacity_mcm": (MAPPED, REGISTERED),
    "power_mw": (MAPPED, PLANNED),
    "status": (REGISTERED, PLANNED),
    "position": (MAPPED, PLANNED),
}
STAGES = {"P": "planned", "U": "under construction"}

# Same-name records beyond these thresholds are different dams. Planned dams have coarse positions and start years.
MAX_POSITION_GAP_M = 10_000
MAX_YEAR_GAP = 10

# Keys that disambiguate same-name dams within a country, most selective first. The two year bucketings are offset
# so that years at most MAX_YEAR_GAP apart share a bucket in at least one of them.
BLOCKING_KEYS = (
    ("to_json(struct(river_key, year, position))",),
    ("rint(10 * position.lon)", "rint(10 * position.lat)"),
    ("floor(10 * position.lon)", "floor(10 * position.lat)"),
    ("river_key", "year"),
    ("river_key",),
    ("year",),
    (f"year div {2 * MAX_YEAR_GAP}",),
    (f"(year + {MAX_YEAR_GAP}) div {2 * MAX_YEAR_GAP}",),
    ("country_key",),
)


def unified_dam_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the three sources into one row per dam, selecting each attribute by source priority.

    `inventory_id` identifies the dam's canonical record, such as "barriers:17". Every source record is written to
    `<out_dir>/records` with its `inventory_id` to provide lineage for each merge.
    """
    folder = resolve_output_folder(spark, out_dir, "unified_dam_inventory")
    records = materialize(_read_source_records(spark, data_dir))
    mapped, planned, registered = (
        records.filter(col("source") == name) for name in (MAPPED, PLANNED, REGISTERED)
    )

    def resolve_mapped_and_planned() -> DataFrame:
        dams = materialize(_cluster_by_position(mapped))
        return union_all([dams, materialize(_assign_inventory_ids(planned, dams))])

    resolved, corrected = run_concurrently(
        spark,
        resolve_mapped_and_planned,
        lambda: materialize(_correct_misspellings(registered, mapped.union(planned))),
    )
    assigned = write_parquet(
        union_all([resolved, _assign_inventory_ids(corrected, resolved)]),
        f"{folder}/records",
    )

    count_columns = {
        "mapped_points": MAPPED,
        "register_entries": REGISTERED,
        "plans": PLANNED,
    }
    inventory = assigned.groupBy("inventory_id").agg(
        *(
            _select_by_source_priority(name, sources)
            for name, sources in SOURCE_PRIORITY.items()
        ),
        *(
            count_if(col("source") == source).alias(name)
            for name, source in count_columns.items()
        ),
    )
    return inventory.select(
        *("position.*" if name == "position" else name for name in inventory.columns)
    )


def _read_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all three sources into one schema, nulling implausible values. `name_id` hashes country and name."""
    mapped = with_coordinates(read_dams(spark, data_dir)).withColumnsRenamed(
        {
            "dam_id": "source_id",
            "year_dam": "year",
            "dam_hgt_m": "height_m",
            "cap_mcm": "capacity_mcm",
        }
    )
    registered = parse_entries(
        read_table(spark, data_dir, "register_rows")
    ).withColumnsRenamed(
        {"row_id": "source_id", "year_built": "year", "dam_status": "status"}
    )
    stage = coalesce(
        *(when(col("stage") == code, status) for code, status in STAGES.items())
    )
    planned = read_table(spark, data_dir, "planned_dams").withColumn("status", stage)
    planned = planned.withColumnsRenamed(
        {"row_id": "source_id", "start_year": "year", "capacity_mw": "power_mw"}
    )

    # Sources use (0, 0) as a placeholder for an unknown position.
    has_position = is_valid_lon_lat("lon", "lat") & F.expr("lon != 0 OR lat != 0")
    records = union_labelled(
        {MAPPED: mapped, REGISTERED: registered, PLANNED: planned}, "source"
    ).select(
        "source_id",
        "source",
        *(clean_text(name).alias(name) for name in ("dam_name", "country", "river")),
        *(
            folded_key(trim(name)).alias(f"{name}_key")
            for name in ("dam_name", "country", "river")
        ),
        *(
            positive_or_null(name).alias(name)
            for name in ("height_m", "capacity_mcm", "power_mw")
        ),
        when(col("year").between(*PLAUSIBLE_YEARS), col("year")).alias("year"),
        lower("status").alias("status"),
        when(has_position, struct("lon", "lat")).alias("position"),
        "last_update",
    )
    return records.selectExpr(
        "*", f"{_hash_if_known('country_key', 'dam_name_key')} AS name_id"
    )


def _cluster_by_position(mapped: DataFrame) -> DataFrame:
    clusters = cluster_by_distance(
        mapped.select("source_id", "position.*"), "source_id", DUPLICATE_DISTANCE_M
    )
    canonical_id = coalesce("group_id", "source_id")
    return mapped.join(clusters, "source_id", "left").select(
        *mapped.columns, _inventory_id(canonical_id)
    )


def _correct_misspellings(records: DataFrame, reference: DataFrame) -> DataFrame:
    """Give manually entered records the `name_id` of a reference name that matches uniquely at edit distance 1.

    Names with no close reference match use the most frequent spelling in `records` within that distance.
    Names with different digits are treated as distinct.
    """
    join_keys = ["country_key", "dam_name_key"]
    closest = materialize(
        find_closest_names(
            records,
            reference.select(*join_keys, "name_id").distinct(),
            *join_keys,
            "name_id",
        )
    )
    reference_matches = closest.filter("edits = 1 AND candidates = 1").selectExpr(
        *join_keys, "name_id AS corrected"
    )

    spellings = (
        records.filter("name_id IS NOT NULL")
        .groupBy(*join_keys, "name_id")
        .count()
        .join(closest, join_keys, "left_anti")
    )
    spellings = spellings.selectExpr(
        "dam_name_key",
        "struct(country_key, regexp_replace(dam_name_key, '[^0-9]', '') AS digits) AS block",
        "struct(-count AS rarity, name_id) AS spelling",
    )
    most_frequent = min_over_similar_names(
        materialize(spellings), "block", "dam_name_key", "spelling"
    )
    corrections = reference_matches.union(
        most_frequent.select("block.country_key", "dam_name_key", "spelling.name_id")
    )
    return (
        lookup(records, corrections, join_keys)
        .withColumn("name_id", coalesce("corrected", "name_id"))
        .drop("corrected")
    )


def _assign_inventory_ids(records: DataFrame, reference: DataFrame) -> DataFrame:
    """Assign each record of a single source the `inventory_id` of its matching dam, or a new one if unmatched."""
    linked = materialize(
        records.join(_link_records(records, reference), "source_id", "left")
    )
    canonical_ids = _find_canonical_records(
        linked.filter("link IS NULL AND name_id IS NOT NULL")
    )
    inventory_id = coalesce(
        "link", _inventory_id(coalesce("founder", "source_id"))
    ).alias("inventory_id")
    return linked.join(canonical_ids, "source_id", "left").select(
        *records.columns, inventory_id
    )


def _find_canonical_records(records: DataFrame) -> DataFrame:
    """Map each `source_id` to the id of its canonical record (`founder`).

    Each record links to the most complete record across its conflict-free blocks. Links are resolved transitively.
    """
    block_keys = ["name_id", "breadth", "block"]
    null_count = "int(river_key IS NULL) + int(year IS NULL) + int(position IS NULL)"
    is_consistent = _is_plausible_match(
        rivers=("min(river_key)", "max(river_key)"),
        years=("min(year)", "max(year)"),
        lons=("min(position.lon)", "max(position.lon)"),
        lats=("min(position.lat)", "max(position.lat)"),
    )
    exploded = _explode_blocking_keys(records)
    most_complete = F.expr(f"min(struct({null_count} AS gaps, source_id)) AS leader")
    representatives = (
        exploded.groupBy(*block_keys)
        .agg(most_complete, is_consistent.alias("is_unanimous"))
        .filter("is_unanimous")
    )
    candidates = lookup(exploded, representatives, block_keys, "inner").groupBy(
        col("source_id").alias("node")
    )
    traced = trace_downstream(
        candidates.agg(F.min("leader")["source_id"].alias("target"))
    )
    return traced.selectExpr("node AS source_id", "terminal AS founder")


def _link_records(records: DataFrame, reference: DataFrame) -> DataFrame:
    """Return `source_id` and `link` for name matches that are unique within a block and have no conflicts."""
    dam_struct = struct("inventory_id", "river_key", "year", "position")
    unambiguous_blocks = (
        _explode_blocking_keys(semi_join(reference, records, "name_id"))
        .groupBy("name_id", "breadth", "block")
        .agg(
            min_by(dam_struct, struct("source", "source_id")).alias("dam"),
            F.expr("min(inventory_id) = max(inventory_id) AS is_sole"),
        )
        .filter("is_sole")
    )
    candidates = lookup(
        _explode_blocking_keys(records),
        unambiguous_blocks,
        ["name_id", "breadth", "block"],
        "inner",
    )
    column_pairs = (
        (name, f"dam.{name}")
        for name in ("river_key", "year", "position.lon", "position.lat")
    )
    matches = candidates.filter(_is_plausible_match(*column_pairs))
    return matches.groupBy("source_id").agg(
        F.expr("min_by(dam.inventory_id, breadth) AS link")
    )


def _explode_blocking_keys(records: DataFrame) -> DataFrame:
    block_hashes = ", ".join(_hash_if_known(*key_exprs) for key_exprs in BLOCKING_KEYS)
    return records.selectExpr(
        "*", f"posexplode(array({block_hashes})) AS (breadth, block)"
    ).filter("block IS NOT NULL")


def _is_plausible_match(rivers: Pair, years: Pair, lons: Pair, lats: Pair) -> Column:
    """Check that rivers are equal and that years and positions are within tolerance, ignoring nulls.

    Each argument is a pair of SQL expressions to compare.
    """
    dx = f"({' - '.join(lons)}) * cos(radians({lats[0]}))"
    dy = " - ".join(lats)
    is_near = f"hypot({dx}, {dy}) * {METRES_PER_DEGREE} <= {MAX_POSITION_GAP_M}"
    return F.expr(
        f"least({' = '.join(rivers)}, abs({' - '.join(years)}) <= {MAX_YEAR_GAP}, {is_near}, true)"
    )


def _select_by_source_priority(name: str, sources: tuple[str, ...]) -> Column:
    priority = array_position(lit(list(reversed(sources))), col("source"))
    sort_key = struct(priority, "last_update", bitwise_not("source_id"))
    return max_by(name, when(isnotnull(name), sort_key)).alias(name)


def _hash_if_known(*exprs: str) -> str:
    all_not_null = " AND ".join(f"({expr}) IS NOT NULL" for expr in exprs)
    return f"if({all_not_null}, xxhash64({', '.join(exprs)}), NULL)"


def _inventory_id(canonical_id: Column) -> Column:
    return concat("source", lit(":"), canonical_id).alias("inventory_id")
