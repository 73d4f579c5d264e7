"""The sales data model: raw columns, staged column spec and entity keys."""

from __future__ import annotations

# The 50 CSV columns of a raw sales export, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)

ROW_ID = "source_row_id"

# Source-system ids that staging drops: identity comes from hashed attributes only.
DROPPED_COLUMNS: tuple[str, ...] = ("sale_customer_id", "sale_seller_id", "sale_product_id")

# Value kinds of the staged columns.
TEXT, INT, DOUBLE, DATE = "text", "int", "double", "date"

# Staged columns in output order: (staged name, raw name, kind).
STAGED_SPEC: tuple[tuple[str, str, str], ...] = (
    ("raw_id", "id", INT),
    ("customer_first_name", "customer_first_name", TEXT),
    ("customer_last_name", "customer_last_name", TEXT),
    ("customer_age", "customer_age", INT),
    ("customer_email", "customer_email", TEXT),
    ("customer_country", "customer_country", TEXT),
    ("customer_postal_code", "customer_postal_code", TEXT),
    ("customer_pet_type", "customer_pet_type", TEXT),
    ("customer_pet_name", "customer_pet_name", TEXT),
    ("customer_pet_breed", "customer_pet_breed", TEXT),
    ("seller_first_name", "seller_first_name", TEXT),
    ("seller_last_name", "seller_last_name", TEXT),
    ("seller_email", "seller_email", TEXT),
    ("seller_country", "seller_country", TEXT),
    ("seller_postal_code", "seller_postal_code", TEXT),
    ("product_name", "product_name", TEXT),
    ("product_category", "product_category", TEXT),
    ("product_price", "product_price", DOUBLE),
    ("product_available_quantity", "product_quantity", INT),
    ("sale_date", "sale_date", DATE),
    ("sale_quantity", "sale_quantity", INT),
    ("sale_total_price", "sale_total_price", DOUBLE),
    ("store_name", "store_name", TEXT),
    ("store_location", "store_location", TEXT),
    ("store_city", "store_city", TEXT),
    ("store_state", "store_state", TEXT),
    ("store_country", "store_country", TEXT),
    ("store_phone", "store_phone", TEXT),
    ("store_email", "store_email", TEXT),
    ("pet_category", "pet_category", TEXT),
    ("product_weight", "product_weight", DOUBLE),
    ("product_color", "product_color", TEXT),
    ("product_size", "product_size", TEXT),
    ("product_brand", "product_brand", TEXT),
    ("product_material", "product_material", TEXT),
    ("product_description", "product_description", TEXT),
    ("product_rating", "product_rating", DOUBLE),
    ("product_reviews", "product_reviews", INT),
    ("product_release_date", "product_release_date", DATE),
    ("product_expiry_date", "product_expiry_date", DATE),
    ("supplier_name", "supplier_name", TEXT),
    ("supplier_contact", "supplier_contact", TEXT),
    ("supplier_email", "supplier_email", TEXT),
    ("supplier_phone", "supplier_phone", TEXT),
    ("supplier_address", "supplier_address", TEXT),
    ("supplier_city", "supplier_city", TEXT),
    ("supplier_country", "supplier_country", TEXT),
)

# Staged kind of each raw column (dropped ids are text: they are never typed).
RAW_KIND: dict[str, str] = {raw: kind for _, raw, kind in STAGED_SPEC}
for _c in DROPPED_COLUMNS:
    RAW_KIND[_c] = TEXT

# Natural key parts per entity, in hash order. The order decides the hash and
# the hash decides the surrogate key, so it must not change.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "customer_nk": ("customer_email", "customer_first_name", "customer_last_name"),
    "seller_nk": ("seller_email", "seller_first_name", "seller_last_name"),
    "supplier_nk": ("supplier_email", "supplier_name", "supplier_phone"),
    "store_nk": ("store_name", "store_email", "store_phone", "store_city", "store_country",
                 "store_location", "store_state"),
    "product_nk": ("product_name", "product_category", "product_brand"),
}

KEY_SEPARATOR = "||"

# Money precision inside the engine: cents for fact money, micro-units for the
# unrounded staged values that product means average.
MONEY_SCALE = 2
MONEY_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(38,2)"
FINE_TYPE = "decimal(24,6)"
