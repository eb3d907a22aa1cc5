WITH reviews AS (
    SELECT * FROM ${typed_sightings}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) = 1
)
SELECT * FROM ${feature_table}
