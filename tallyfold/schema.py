"""Schema constants for the sales workbooks: column groups, sheet roles and fixed labels."""

PRODUCT_LEVELS = ("sector", "categoria", "sub_categoria", "linea", "marca")
PRODUCT_CODE_COLUMNS = tuple(f"{level}_clave" for level in PRODUCT_LEVELS)

# An item is a combination of office, customer and product. Purchases and street sales are joined on
# item and month, and only within the same workbook.
ITEM_KEY = ("oficina_ventas", "cod_cliente", *PRODUCT_LEVELS)
ITEM_MONTH_KEY = (*ITEM_KEY, "mes")
ALLOCATION_KEY = ("workbook_id", *ITEM_MONTH_KEY)

# Columns that distinguish purchases with the same allocation key but are not part of the join key.
IDENTITY_COLUMNS = (
    "nif",
    "agrupa_clientes",
    "formato",
    "nom_cliente",
    *PRODUCT_CODE_COLUMNS,
)

# Identifiers that may be numeric in the source. These columns are required in every sheet.
CODE_COLUMNS = ("nif", "cod_cliente", *PRODUCT_CODE_COLUMNS)

# Columns that recode rules may change.
RECODED_COLUMNS = ("cod_cliente", "nom_cliente", "nif")

DIMENSIONS = (
    "oficina_ventas",
    "tipologia",
    "nif",
    "agrupa_clientes",
    "formato",
    "cod_cliente",
    "nom_cliente",
    *(name for pair in zip(PRODUCT_LEVELS, PRODUCT_CODE_COLUMNS) for name in pair),
    "mes",
)
TEXT_DIMENSIONS = tuple(name for name in DIMENSIONS if name not in PRODUCT_CODE_COLUMNS)

SALES_MEASURES = (
    "ppto_neto_cop",
    "venta_neta_cop",
    "venta_neta_kg",
    "venta_neta_ant_cop",
    "venta_neta_ant_kg",
    "ppto_neto_kg",
)
DISCOUNT_MEASURES = ("ppto_dctos", "dctos_act")
MEASURES = (*SALES_MEASURES, *DISCOUNT_MEASURES)

CHANNEL_COLUMNS = ("canal", "sub_canal")
DISCOUNT_ATTRIBUTION_COLUMNS = ("canal_dctos", "sub_canal_dctos", "tipologia_dctos")
FACT_COLUMNS = (
    "workbook_id",
    *DIMENSIONS,
    *MEASURES,
    "tipo_venta",
    *CHANNEL_COLUMNS,
    *DISCOUNT_ATTRIBUTION_COLUMNS,
)

# Sheet names, matched exactly.
CHAIN_SHEET = "GC"
DIRECT_SHEETS = ("Sin GC y AC", "Digital", CHAIN_SHEET)
PURCHASE_SHEET = "AC - Compras"
STREET_SHEET = "AC - Calle"
AGENT_SHEETS = (PURCHASE_SHEET, STREET_SHEET)
COMPANY_SHEETS = (*DIRECT_SHEETS, PURCHASE_SHEET)
KNOWN_SHEETS = (*DIRECT_SHEETS, *AGENT_SHEETS)

# Values of tipo_venta.
SALE_TYPE_DIRECT = "Compañia"
SALE_TYPE_PURCHASE = "Compra"
SALE_TYPE_STREET = "Calle"

# The outlet type and channel that agents' discounts are booked under.
AGENT_OUTLET_TYPE = "Agente Comercial"
AGENT_CHANNEL = "Tradicional"

# Placeholder for a missing dimension value after cleaning.
MISSING_TEXT = "nan"
BLANK_TEXTS = (MISSING_TEXT, "")

# Sentinel outlet type for unallocated amounts. Cleaning strips parentheses, so it cannot collide with a real type.
UNASSIGNED = "(unassigned)"

# Month labels in calendar order.
MONTHS = (
    "ENE",
    "FEB",
    "MAR",
    "ABR",
    "MAY",
    "JUN",
    "JUL",
    "AGO",
    "SEP",
    "OCT",
    "NOV",
    "DIC",
)

# Mapping from sales sheet headers to column names.
STANDARD_HEADERS = {
    "Oficina de ventas": "oficina_ventas",
    "Tipología / Segmento 3": "tipologia",
    "NIF": "nif",
    "Agrupación Clientes": "agrupa_clientes",
    "Formato": "formato",
    "Cod_Cliente": "cod_cliente",
    "Nom_Cliente": "nom_cliente",
    "Sector": "sector",
    "Sector_Clave": "sector_clave",
    "Categoria": "categoria",
    "Categoria_Clave": "categoria_clave",
    "Sub_Categoria": "sub_categoria",
    "Sub_Categoria_Clave": "sub_categoria_clave",
    "Línea": "linea",
    "Línea_Clave": "linea_clave",
    "Linea": "linea",
    "Marca": "marca",
    "Marca_Clave": "marca_clave",
    "Mes": "mes",
    "Ppto Neto Acum Año Actual $": "ppto_neto_cop",
    "Venta Neta Acum Año Actual $": "venta_neta_cop",
    "Venta Neta Acum Año Actual KG": "venta_neta_kg",
    "Venta Neta Acum Año Anterior $": "venta_neta_ant_cop",
    "Venta Neta Acum Año Anterior KG": "venta_neta_ant_kg",
    "Ppto Neto Acum Año Actual KG": "ppto_neto_kg",
    "Descuentos Ppto Acum Año Actual $": "ppto_dctos",
    "Descuentos Acum Año Actual $": "dctos_act",
}

# Mapping from channel lookup sheet headers to column names.
LOOKUP_HEADERS = {"TIPOLOGIA": "tipologia", "CANAL": "canal", "SUB_CANAL": "sub_canal"}
