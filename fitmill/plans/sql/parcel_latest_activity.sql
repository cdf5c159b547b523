-- Each parcel's latest activity as one typed row.
WITH latest AS (
    SELECT tracking_number, CASE WHEN json_valid(response)
        THEN response -> '$.trackResponse.shipment[0].package[0].activity[0]' END AS activity
    FROM parcel_status
    QUALIFY row_number() OVER (
        PARTITION BY tracking_number ORDER BY fetched_at DESC, response DESC NULLS LAST
    ) = 1
),
parcels AS (
    SELECT tracking_number, coalesce(json_type(activity) = 'OBJECT', false) AS is_found,
        activity ->> '$.location.address.city' AS city,
        activity ->> '$.location.address.stateProvince' AS state,
        activity ->> '$.location.address.postalCode' AS zip,
        activity ->> '$.status.description' AS status,
        CASE WHEN regexp_full_match(activity ->> '$.date', '\d{8}')
            THEN CAST(try_strptime(activity ->> '$.date', '%Y%m%d') AS DATE) END AS status_date,
        CASE WHEN regexp_full_match(activity ->> '$.time', '([01]\d|2[0-3])[0-5]\d[0-5]\d')
            THEN strftime(try_strptime(activity ->> '$.time', '%H%M%S'), '%H:%M:%S')
        END AS status_time
    FROM latest
)
SELECT * FROM parcels
