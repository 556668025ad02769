"""Event type constants used by the product reports. Values are compared by exact match."""

from growthlens.operators.funnels import Funnel

FILE_CREATED = "file_created"
FILE_SHARED = "file_shared"
PURCHASE = "purchase"

PURCHASE_FUNNEL = Funnel(("view_product", "add_to_cart", PURCHASE))
