"""Business constants of the back office, as plain data.

Every job takes these as defaults and accepts other values as parameters.
"""

from __future__ import annotations

from decimal import Decimal

# Marketplace names whose commission comes from the Amazon listing fee.
AMAZON_MARKETPLACES = ("Amazon US", "Amazon CA", "Amazon US FBA", "Amazon FBA US", "Amazon CA FBA",
                       "Amazon FBA CA")
WALMART_MARKETPLACES = ("Walmart US",)
SHOPIFY_MARKETPLACES = ("Shopify US",)
EBAY_MARKETPLACES = ("Ebay US", "Ebay CA")

# Fulfilment-by-marketplace orders: US ones pay the listed fee, CA ones the fee
# converted with the currency factor below. Only the first two names carry a fee.
FBA_FEE_MARKETPLACES = ("Amazon US FBA", "Amazon CA FBA")
FBA_US_MARKETPLACES = ("Amazon US FBA", "Amazon FBA US")
FBA_CA_MARKETPLACES = ("Amazon CA FBA", "Amazon FBA CA")
CAD_FACTOR = Decimal("0.7573690226941399")

# Share kept after commission when no listing fee applies.
DEFAULT_LISTING_KEEP = Decimal("0.85")
EBAY_KEEP = Decimal("0.88")
SHOPIFY_DROPSHIP_KEEP = Decimal("0.992")
# Flat eBay charge per goods line.
EBAY_LINE_CHARGE = Decimal("0.30")

# Line markers.
DROPSHIP_ROUTE = 6
WAREHOUSE_ROUTE = 3
SPECIAL_PRICE = Decimal("1.00")
BUY_ROUTE = 5

# SKU grammar: allowed leading version tokens.
SKU_VERSIONS = ("PS", "PS2", "PS3", "PS4", "PS5", "PSF", "PSD", "PSW", "PC", "PC2", "PC3", "PC4",
                "PC5", "PC6", "PCF")
SUPPORTED_VERSIONS = ("PS3", "PS4", "PS5")
WAREHOUSE_SUPPLIERS = ("WH",)

# Feed stores and the marketplace each one sells on.
STORE_MARKETPLACES = {208908: "Amazon", 208909: "Amazon", 208910: "Ebay", 208913: "Shopify",
                      208917: "Walmart"}
FEED_STORES = tuple(STORE_MARKETPLACES)
UNKNOWN_STORE_MARKETPLACE = "Error"

# Countries by ship-to code.
COUNTRY_IDS = {"US": 233, "CA": 38}
US_COUNTRY_ID = 233

# Stock: company whose stock counts, and locations left out of free stock.
STOCK_COMPANY = 1
FREE_STOCK_EXCLUDED_LOCATIONS = tuple(range(1, 7)) + tuple(range(9, 20)) + (828, 4312)
REPORT_EXCLUDED_LOCATIONS = FREE_STOCK_EXCLUDED_LOCATIONS + (4342,)

# Sales map: state names left out, compared case-sensitively.
SALES_MAP_EXCLUDED_STATES = ("CALIFORNIA", "IOWA")
SALES_MAP_BANDS = 8

# Shipping zones by US state code.
SECOND_DAY_ZONE = ("PA", "TN", "SD", "IN", "IL", "KS", "IA", "KY", "MI", "MN", "MO", "NE", "WI",
                   "WV", "OH")
EXPRESS_ZONE = SECOND_DAY_ZONE
EXPEDITED_ZONE = ("SD", "IN", "IL", "KS", "IA", "MI", "MN", "MO", "NE", "WI", "ND", "OH")

# Ounces at which a parcel is heavy, and the thresholds for a signature.
HEAVY_OUNCES = 15
SIGNATURE_TOTAL = Decimal("200")
SECOND_DAY_ZONE_SIGNATURE_TOTAL = Decimal("300")
BIG_SHIPPING_GAP = Decimal("100")
SERVICE_PREFIX = "Amazon "
SIGNATURE_SUFFIX = " Signature Required"

# Default report date.
DEFAULT_AS_OF = "2024-12-20 00:00:00"
