"""Shared constants and default settings for the recommendation service."""

# Stored model labels: the two daily ranking models, then the two all-time top-product models.
TOP_PRODUCTS = "top_products"
TOP_CTR = "top_ctr"
BEST_PRODUCT = "top_product"
BEST_CTR = "top_CTR"
DAILY_MODELS = (TOP_PRODUCTS, TOP_CTR)

# Event types. They are case-sensitive, and any other type is ignored.
VIEW = "view"
IMPRESSION = "impression"
CLICK = "click"

# Date ranges are inclusive at both ends, so the ranking window covers 31 dates and the history window 8.
WINDOW_DAYS = 30
HISTORY_DAYS = 7
LIST_LENGTH = 20

# A date's lists go live at this hour of the following day.
PUBLISH_HOUR = 3

# Maximum string length, in characters, in the serving database.
MAX_TEXT_LENGTH = 255

# HTTP status codes for lookups.
HTTP_OK = 200
HTTP_NOT_FOUND = 404
