"""Shared SQL fragments that restate the layers over the input tables."""

LISTING_SELECT = (
    "id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
    "postal_code, country, longitude, latitude, phone, website_url, state, street"
)

# bronze, silver and gold restated over brewery_landing. Upper-casing maps the
# German sharp s to 'SS' as full Unicode case mapping does.
LAYERS_CTE = f"""
WITH landing AS (SELECT {LISTING_SELECT} FROM brewery_landing),
bronze AS (SELECT DISTINCT * FROM landing WHERE id IS NOT NULL),
silver AS (
  SELECT id, trim(upper(replace(name, 'ß', 'ss')), ' ') AS name, brewery_type, address_1, address_2,
         address_3, trim(city, ' ') AS city, state_province, postal_code, country, longitude, latitude,
         phone, website_url, nullif(upper(replace(state, 'ß', 'ss')), '') AS state, street
  FROM bronze
),
gold AS (SELECT state, brewery_type, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY state, brewery_type)
"""
