-- The parcel status for every inquiry, once all mails have arrived.
WITH latest AS (
    SELECT tracking_number, CASE WHEN json_valid(response)
        THEN response -> '$.trackResponse.shipment[0].package[0].activity[0]' END AS activity
    FROM parcel_status
    QUALIFY row_number() OVER (
        PARTITION BY tracking_number ORDER BY fetched_at DESC, response DESC NULLS LAST
    ) = 1
),
inquiries AS (
    SELECT message_id, regexp_extract(body, '92[0-9]{24}') AS tracking_number
    FROM mails
    WHERE item_type = 'mail' AND regexp_matches(body, '92[0-9]{24}')
)
SELECT message_id, tracking_number, coalesce(json_type(activity) = 'OBJECT', false) AS is_found,
    activity ->> '$.status.description' AS status
FROM inquiries LEFT JOIN latest USING (tracking_number)
