"""Schemas of the input tables and formats of the text files stored in ``feed_lines`` and ``lookup_lines``."""

from __future__ import annotations

from geoloom.functions.projections import WGS84_SRID, MERCATOR_SRID
from geoloom.sources.text import DelimitedFormat, FixedWidthFormat


def _parse_columns(spec: str, default_type: str = "string") -> dict[str, str]:
    """Parse whitespace-separated tokens such as ``name`` or ``population:bigint`` into a name-to-type mapping."""
    return {
        name: dtype or default_type
        for name, _, dtype in (token.partition(":") for token in spec.split())
    }


TABLE_SCHEMAS = {
    "gazetteer": _parse_columns(
        """geonameid:bigint name asciiname altnames lat:double lon:double featureclass featurecode countrycode cc2
        admin1 admin2 admin3 admin4 population:bigint elevation:int dem:int timezone mod_date:date"""
    ),
    "alt_names": _parse_columns(
        """alternatenameid:bigint geonameid:bigint isolanguage alternatename ispreferredname isshortname iscolloquial
        ishistoric date_from date_to"""
    ),
    "places": _parse_columns(
        """fid:bigint name nameascii name_en name_qa name_qe name_qo adm0name adm0_a3 adm1name iso_a2 scalerank:int
        pop_max:bigint geonamesid:bigint article_title longitude:double latitude:double"""
    ),
    "occurrences": _parse_columns(
        """gbifid:bigint datasetkey occurrenceid kingdom phylum classname ordername family genus species
        infraspecificepithet taxonrank scientificname countrycode locality publishingorgkey decimallatitude:double
        decimallongitude:double coordinateuncertaintyinmeters:double coordinateprecision:double elevation:double
        elevationaccuracy:double depth:double depthaccuracy:double eventdate:date event_day:int event_month:int
        event_year:int taxonkey:bigint specieskey:bigint basisofrecord institutioncode collectioncode catalognumber
        recordnumber identifiedby dateidentified license rightsholder recordedby typestatus establishmentmeans
        lastinterpreted:timestamp mediatype issue"""
    ),
    "vernacular_names": _parse_columns(
        "taxonid:bigint vernacularname lang country countrycode sex lifestage source_name"
    ),
    "admin_areas": _parse_columns(
        """fid:bigint layer geoid name iso_a2 adm0_a3 fips_10 continent subregion popestimate2022 popestimate2023
        indicator wkb_geometry:binary"""
    ),
    "world_layers": _parse_columns(
        """fid:bigint layer basin_level:int hybas_id:bigint up_area:double tmp_dc_syr:double upland_skm:double
        hybas_l12:bigint tec_cl_cmj:int ord_clas:int eco_name realm_name biome:int gridcode:int elev:double
        wkb_geometry:binary"""
    ),
    "raster_strips": _parse_columns(
        "raster file_name pixel_size:double py:int px0:int cells:array<float>"
    ),
    "map_features": _parse_columns(
        """fid:bigint extract_name layer osm_id:bigint name highway waterway railway place amenity admin_level
        building landuse z_order:int other_tags wkb_geometry:binary"""
    ),
    "map_elements": _parse_columns(
        "element_id lon:double lat:double refs:array<string> ref_roles:array<string> tags"
    ),
    "feed_lines": _parse_columns(
        "line_id:bigint feed file_name line_no:int line_bytes:binary"
    ),
    "lookup_lines": _parse_columns("line_id:bigint file_name line_no:int line_text"),
}

LAYER_SRIDS = {
    "admin_areas": WGS84_SRID,
    "world_layers": WGS84_SRID,
    "map_features": MERCATOR_SRID,
}

POINT_LAYERS = ("points",)
LINE_LAYERS = ("lines", "river", "contour", "railroad")
POLYGON_LAYERS = tuple(
    "polygons subunit state county district block town basin ecoregion climate".split()
)
LAYER_DIMENSIONS = {
    name: dimension
    for dimension, names in enumerate((POINT_LAYERS, LINE_LAYERS, POLYGON_LAYERS))
    for name in names
}

DAYS = range(1, 32)
INDICATOR_TYPE = "decimal(28,8)"

FEED_ENCODINGS = {"attributes": "ISO-8859-1"}
# Files in the "articles" feed declare their own columns, which always include these.
ARTICLE_COLUMNS = ("item", "article_title", "article_offset", "label")
FEEDS = {
    "stations": FixedWidthFormat(
        _parse_columns(
            "id latitude:double longitude:double elevation:double state name gsn_flag hcn_flag wmo_id"
        ),
        spans=(
            (1, 12),
            (13, 8),
            (22, 9),
            (32, 6),
            (39, 2),
            (42, 30),
            (73, 3),
            (77, 3),
            (81, 5),
        ),
    ),
    "daily": DelimitedFormat(
        _parse_columns("id year:int month:int element")
        | _parse_columns(
            " ".join(f"value{day}:int mflag{day} qflag{day} sflag{day}" for day in DAYS)
        )
    ),
    "reports": DelimitedFormat(
        _parse_columns(
            "station_id observed_at:timestamp latitude:double longitude:double temp:double wind_sp:double wx sky"
        )
    ),
    "attributes": DelimitedFormat(
        _parse_columns(
            """PRUID_PRIDU PRNAME_PRNOM CDUID_DRIDU CDNAME_DRNOM POPCTRRANAME_CTRPOPRRNOM DAUID_ADIDU DBUID_IDIDU
            DBPOP2021_IDPOP2021 DBTDWELL2021_IDTLOG2021 DBAREA2021_IDSUP2021"""
        )
    ),
}

LOOKUPS = {
    "feature_codes.txt": DelimitedFormat.plain(
        _parse_columns("featurecode name notes")
    ),
    "language_codes.tsv": DelimitedFormat(
        _parse_columns("iso_639_3 iso_639_2 iso_639_1 languagename"), "\t"
    ),
    "country_info.txt": DelimitedFormat.plain(
        _parse_columns(
            """iso iso3 iso_numeric:int fips country capital area:double population:int continent tld currencycode
            currencyname phone postalcodeformat postalcoderegex languages geonameid:int neighbours equivalentfips"""
        )
    ),
    "basic_indicators.tsv": DelimitedFormat(
        _parse_columns(
            """country:string area pop pop_rate pop_density gdp gdp_rate gdp_capita exports imports total_trade fdi
            visitor_arrivals""",
            INDICATOR_TYPE,
        ),
        "\t",
    ),
    "macro_indicators.tsv": DelimitedFormat(
        _parse_columns(
            """country:string inflation_rate currency:string exchange_rate_us labour_rate unemployment_rate
            exports_to_gdp imports_to_gdp total_trade_to_gdp exports_value_rate imports_value_rate
            total_trade_value_rate fdi_change fdi_change_rate""",
            INDICATOR_TYPE,
        ),
        "\t",
    ),
    "climate_legend.txt": DelimitedFormat.plain(
        _parse_columns("gridcode:int abbrev name")
    ),
    "biome_legend.txt": DelimitedFormat.plain(_parse_columns("biome:int name")),
    "atlas_pages.csv": DelimitedFormat(
        _parse_columns("page:int longitude latitude", "double")
    ),
    "atlas_extents.csv": DelimitedFormat(
        _parse_columns("longitude latitude x_min x_max y_min y_max", "double")
    ),
    "glyphs.tsv": DelimitedFormat(_parse_columns("letter advance:int wkt"), "\t"),
}
