"""Domain constants for the compressor market: labels, headers, word lists and default rules."""

# Fallback labels for unidentified values.
OTHER = "Other"
UNKNOWN_COMPANY = "Unknown_Company"
UNKNOWN_MODEL = "Unknown_Model"
UNKNOWN_FAMILY = "Unknown_Family"
UNKNOWN_TYPE = "Unknown Type"

# Source workbook layout: year folders, header row, and header-to-column-name mapping.
DELIVERY_YEARS = (2021, 2022, 2023, 2024, 2025, 2026)
TRADE_HEADER_ROW = 8
HEADER_NAMES = {
    "海关编码": "hs_code",
    "详细产品名称": "detailed_description",
    "日期": "decl_date",
    "印度进口商": "indian_importer",
    "数量单位": "quantity_units",
    "数量": "quantity",
    "美元总金额": "total_dollar_amount",
    "美元单价": "usd_unit_price",
    "卢比总金额": "total_rupees_amount",
    "卢比单价": "rupees_unit_price",
    "成交外币金额": "trans_amount_foreign_currency",
    "成交外币单价": "trans_unit_price_foreign_currency",
    "币种": "currency",
    "月度": "monthly",
    "国外出口商": "foreign_exporter",
    "原产国": "origin_country",
    "产销洲": "export_continent",
    "印度目的港": "entry_port",
    "国外装货港": "shipping_port",
    "产品描述": "product_description",
    "卢比总税费": "rupees_total_taxes",
    "关单号": "customer_order_number",
    "印度港口代码": "indian_port_code",
    "运输方式": "transport_method",
    "报关行": "transport_company",
    "报关行代码": "transport_company_code",
    "进口商地址": "importer_address",
    "进口商邮编": "importer_zip_code",
    "进口商企业编码": "importer_company_code",
    "进口商城市": "importer_city",
    "出口商地址": "exporter_address",
    "合同号": "contract_no",
    "进出口": "import_or_export",
}

# Columns that must contain a numeric value in every source row.
REQUIRED_NUMBERS = (
    "quantity",
    "total_dollar_amount",
    "usd_unit_price",
    "total_rupees_amount",
    "rupees_unit_price",
)

# Headers of the exchange-rate download and the two manually maintained workbooks.
RATE_HEADERS = {
    "DATE": "rate_date",
    "US dollar/Euro (EXR.D.USD.EUR.SP00.A)": "usd_per_eur",
}
CATALOG_HEADERS = {
    "Company": "company",
    "Model Family": "model_family",
    "Model Details": "model_details",
    "Compressor Type": "compressor_type",
    "Compressor Family": "compressor_family",
    "Parts Characters": "spares_pattern",
    "Min Unit Price": "min_unit_price",
}
SUPPLIER_HEADER_ROW = 3

# Exporters of vehicle air conditioning, which is out of scope for this market.
CAR_MAKERS = ("MERCEDES", "DAIMLER", "VOLVO", "TOYOTA", "FORD", "HYUNDAI", "JAGUAR")

# The two tariff codes under which most refrigeration compressors are declared.
MAIN_TARIFF_CODES = (84143000, 84148011)

# Compressor type keywords to match in descriptions, in priority order.
KEYWORD_TYPES = ("Recip", "Scroll", "Screw", "Rotary")

# Maps each catalog type to the keyword types it overrides.
OVERRULED_KEYWORDS = {
    "Recip": KEYWORD_TYPES,
    "Screw": KEYWORD_TYPES,
    "Scroll": KEYWORD_TYPES,
    "Open-type": ("Recip", "Scroll", "Screw"),
    "ACP": ("Recip", "Scroll", "Screw"),
}

# Compressor types expected in the final history.
EXPECTED_TYPES = (
    UNKNOWN_TYPE,
    "Recip",
    "Screw",
    "Scroll",
    "Open-type",
    "Centrifugal",
    "Rotary",
)

# Weight units, and the euro unit price up to which an item is not considered a compressor.
WEIGHT_UNITS = ("KGS", "KGS ")
PRICE_FLOOR = 90

# Default rules, used when no custom rule table is provided.

# Competitors in priority order, each with the aliases to match in exporter names.
DEFAULT_ALIASES = {
    "Frascold": ("FRASCOLD",),
    "MYCOM": ("MAYEKAWA",),
    "Snowman": ("FUJIAN", "SRM", "SNOWMAN"),
    "Hanbell": ("HANBELL", "COMER"),
    "Fu Sheng": ("FU SHENG", "FUSHENG"),
    "Daikin": ("DAIKIN",),
    "J&E Hall": ("J&E", "J & E"),
    "GEA": ("GEAREFRIG", "GEA REFRIG"),
    "Dorin": ("DORIN",),
    "Bock": ("BOCK",),
    "Danfoss": ("DANFOSS",),
    "Copeland/Emerson": ("EMERSON", "COPELAND"),
    "BITZER": ("BITZER",),
    "Siam": ("SIAM",),
    "Invotech": ("INVOTECH",),
}

# Per-competitor replacements of part numbers with model codes, applied to descriptions in order.
DEFAULT_REWRITES = {
    "Bock": {
        "14057": " FEX ",
        "14056": " FKX ",
        "20250": " FKX ",
        "20071": " FKX ",
        "11712": " F16 ",
        "11702": " F16 ",
        "11700": " F16 ",
        "144": " HG ",
    },
}

# Competitors with multi-word model names, for which spaces are replaced with underscores.
DEFAULT_UNDERSCORED = ("BITZER",)

# Untrusted compressor types per competitor.
DEFAULT_VOID_TYPES = {"Danfoss": ("Recip",), "Bock": ("Screw",)}

# Model watchlist per competitor.
DEFAULT_WATCHED_MODELS = {
    "Danfoss": (
        "TTS300",
        "TTS350",
        "TTS400",
        "TTS450",
        "TGS230",
        "TGS310",
        "TGS380",
        "TGS390",
        "TGS490",
        "TTH375",
        "TGH285",
        "VTX1600",
    ),
}

# Known codes per competitor; each description is expected to contain at least one.
DEFAULT_KNOWN_CODES = {"Siam": ("ANB", "AN6", "RE", "LNB", "SNB", "TNB")}

# Names that identify a major exporter.
DEFAULT_MAJOR_NAMES = (
    "Bock",
    "Danfoss",
    "Mayekawa",
    "Dorin",
    "Fujian",
    "SRM",
    "Comer",
    "Fu Sheng",
    "Daikin",
    "J&E",
    "J & E",
    "GEA",
    "Frascold",
    "Hanbell",
    "Snowman",
    "Emerson",
    "Copeland",
    "Bitzer",
    "Siam",
    "Invotech",
)

# Domain terms that supplement the general English lexicon.
TRADE_WORDS = (
    "Screw",
    "Compressor",
    "Comp",
    "Compresor",
    "Recip",
    "Rotary",
    "Centrifugal",
)
