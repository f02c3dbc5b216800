"""Listing filters and metric expressions shared by the market reports."""

from doorstep.functions.dates import utc_month

APARTMENT = "property_type = 'apartment'"
IS_APARTMENT_FOR_SALE = f"{APARTMENT} AND deal_type = 'sale'"

# Price per square metre, and the filter for listings where it is defined.
HAS_PRICE_AND_AREA = "price_uzs_normalized > 0 AND living_area_m2 > 0"
UNIT_PRICE = "(cast(price_uzs_normalized AS double) / cast(living_area_m2 AS double))"

CREATED_MONTH = utc_month("created_at")
