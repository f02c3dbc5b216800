"""Detect duplicate listings of the same property: reposts, cross-source matches and clusters."""

import math

from pyspark.sql import DataFrame

from doorstep.functions.geo import (
    AXES,
    chord_distance,
    meters_to_chord,
    position,
    chord_to_meters,
)
from doorstep.functions.ids import digest
from doorstep.functions.sql import (
    all_not_null,
    assign,
    pushdown_barrier,
    double,
    exprs,
    quote,
)
from doorstep.functions.text import normalize_text, trim_whitespace
from doorstep.operators.segments import HAS_PRICE_AND_AREA
from doorstep.scaling.components import connected_components
from doorstep.scaling.joins import lookup
from doorstep.scaling.point_tree import Grid, PointTree
from doorstep.scaling.series import (
    SkewAwareWindow,
    first_after,
    last_before,
    min_before,
    sum_before,
)
from doorstep.scaling.staging import stage
from doorstep.schemas import AREA, PRICE
from doorstep.settings import BOARD, Site


def relisted_ads(listings: DataFrame) -> DataFrame:
    """Find listings with the same source, title and address as an earlier one, with the first date and price ratio."""
    postings = listings.filter(
        f"{trim_whitespace('title')} != '' AND {trim_whitespace('address_raw')} != ''"
    ).selectExpr(
        f"unhex({digest(['source', normalize_text('title'), normalize_text('address_raw')])}) AS wording",
        "created_at",
        "id",
        "cast(if(price_uzs_normalized > 0, price_uzs_normalized, NULL) AS double) AS price",
    )
    numbered = SkewAwareWindow(
        postings, ["wording"], ["created_at", "id"], listings.count()
    ).scan(
        postings,
        previous=last_before("struct(id, price)"),
        earlier=sum_before("1"),
        first_created_at=min_before("created_at"),
    )
    return numbered.filter("earlier > 0").selectExpr(
        "id",
        "previous.id AS previous_id",
        "cast(earlier + 1 AS int) AS posting",
        "first_created_at",
        "price / previous.price AS price_ratio",
    )


def property_clusters(
    listings: DataFrame, min_description_length: int = 50
) -> DataFrame:
    """Cluster listings by property, returning the cluster id (its smallest listing id), size and source count.

    Listings are linked transitively by identical attributes (location, type, area and price) or by an
    identical long description. To avoid generating pairs, listings with identical attributes share one
    graph node, and nodes that share a description are each connected to a single hub node.
    """
    fingerprints = stage(_build_fingerprints(listings, min_description_length)).frame
    with_description = fingerprints.filter("wording IS NOT NULL")
    hubs = with_description.groupBy("wording").agg(
        *exprs("min(node) AS hub", "max(node) != min(node) AS shared")
    )
    edges = lookup(
        with_description, stage(hubs.filter("shared")), ["wording"], ["id"], "inner"
    )
    components = stage(connected_components(edges.selectExpr("node AS a", "hub AS b")))
    members = assign(
        lookup(fingerprints, components, ["node"], ["id"]),
        cluster="coalesce(component, node)",
    )

    clusters = (
        members.groupBy("cluster", "source")
        .agg(*exprs("min(id) AS first_id", "count(*) AS listings"))
        .groupBy("cluster")
        .agg(
            *exprs(
                "min(first_id) AS first_id",
                "sum(listings) AS listings",
                "cast(count(*) AS int) AS sources",
            )
        )
        .filter("listings > 1")
    )
    return lookup(members, stage(clusters), ["cluster"], ["id"]).selectExpr(
        "id",
        "coalesce(first_id, id) AS cluster_id",
        "coalesce(listings, 1) AS cluster_size",
        "coalesce(sources, 1) AS sources",
    )


def _build_fingerprints(listings: DataFrame, min_description_length: int) -> DataFrame:
    """Hash wide columns into `wording` (the description) and `node` (the attributes, else `wording`, else the id)."""
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates get the same hash.
    attributes = ["location.lon + 0D", "location.lat + 0D"]
    attributes += [
        "property_type",
        "living_area_m2",
        "price_original",
        "currency_original",
    ]
    attributes_digest = digest(
        [f"cast({attribute} AS string)" for attribute in attributes]
    )
    digests = assign(
        listings.selectExpr(
            "*", pushdown_barrier(f"{normalize_text('description')} AS text")
        ),
        facts=f"if({all_not_null(attributes)}, unhex({attributes_digest}), NULL)",
        wording=f"if(length(text) >= {min_description_length}, unhex({digest(['text'])}), NULL)",
    )
    return digests.selectExpr(
        "id",
        "source",
        "wording",
        "coalesce(facts, wording, cast(id AS binary)) AS node",
    )


def cross_source_matches(
    listings: DataFrame,
    meters: float = 100,
    area_percent: int = 2,
    price_percent: int = 5,
    site: Site = BOARD,
) -> DataFrame:
    """Match other sources' listings to the nearby `site` listing of the same type closest in price, then area.

    Comparing all nearby pairs is quadratic in dense areas. Instead, the site's listings are bucketed by
    tree node and exact area, and sorted by price. Each listing from another source is sorted into every
    bucket within range and compared only with its lower- and higher-priced neighbors there.
    """
    bucketed = stage(_bucket_listings(listings, meters, area_percent, site))
    with_neighbors = SkewAwareWindow(
        bucketed.frame, ["node_id", "shelf"], ["price", "id"], bucketed.rows
    ).scan(bucketed.frame, cheaper=last_before("item"), dearer=first_after("item"))
    match_struct = f"""struct(
        cast(abs(match.price - price) AS {PRICE}) AS price_gap,
        cast(abs(shelf - area) AS {AREA}) AS area_gap,
        match.id AS match_id,
        {chord_to_meters(chord_distance("match"))} AS meters)"""
    return (
        with_neighbors.filter("id IS NOT NULL")
        .selectExpr("*", "explode(array(cheaper, dearer)) AS match")
        .filter(f"100 * abs(match.price - price) <= {price_percent} * price")
        .groupBy("id")
        .agg(*exprs(f"min({match_struct}) AS best"))
        .selectExpr(
            "id", "best.match_id", "best.price_gap", "best.area_gap", "best.meters"
        )
    )


def _bucket_listings(
    listings: DataFrame, meters: float, area_percent: int, site: Site
) -> DataFrame:
    """Union the site's listings (as `item`) and other sources' (with `id`), keyed by (node_id, shelf, price).

    `shelf` is the bucket's exact area. An `item` row has a null `id`, so it sorts before another
    source's row with the same price.
    """
    eligible = listings.filter(
        f"location IS NOT NULL AND property_type IS NOT NULL AND {HAS_PRICE_AND_AREA}"
    ).selectExpr(
        "id",
        f"source = {quote(site.source)} AS own",
        "property_type",
        *position("location"),
        "living_area_m2 AS area",
        "price_uzs_normalized AS price",
    )
    # Build a separate tree for each area band, as wide as the tolerance, to limit the buckets per node.
    log_lower = math.log(1 - area_percent / 100) - 1e-9
    log_upper = math.log(1 + area_percent / 100) + 1e-9

    def area_band(log_shift: float) -> str:
        return (
            f"floor((ln(area) + {double(log_shift)}) / {double(log_upper - log_lower)})"
        )

    grid = Grid(meters_to_chord(meters), ["property_type", "band"])
    indexed = grid.place(
        assign(eligible.filter("own"), band=area_band(0)), listings.count(), tie=["id"]
    )
    members = grid.members(stage(indexed).frame)
    candidates = members.groupBy("node_id", "area", "price").agg(
        *exprs("min(struct(id, price, x, y, z)) AS item")
    )
    queries = eligible.filter("NOT own").selectExpr(
        "*",
        f"explode(sequence({area_band(log_lower)}, {area_band(log_upper)})) AS band",
    )
    bucketed_queries = (
        PointTree(grid, members, areas="collect_set(area)")
        .cover(queries, double(grid.reach))
        .selectExpr(
            "id",
            *AXES,
            "area",
            "price",
            "node.id AS node_id",
            "explode(node.areas) AS shelf",
        )
        .filter(f"100 * abs(shelf - area) <= {area_percent} * area")
    )
    return bucketed_queries.unionByName(
        candidates.withColumnRenamed("area", "shelf"), allowMissingColumns=True
    )
