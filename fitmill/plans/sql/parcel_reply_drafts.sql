-- The drafted reply to every mail that names a parcel.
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
),
inquiries AS (
    SELECT message_id, html_body, regexp_extract(body, '92[0-9]{24}') AS tracking_number
    FROM mails
    WHERE item_type = 'mail' AND regexp_matches(body, '92[0-9]{24}')
),
facts AS (
    SELECT message_id, tracking_number, html_body, status,
        CASE WHEN city IS NOT NULL THEN 'with_city' WHEN is_found THEN 'without_city'
            ELSE 'not_found' END AS template,
        city || ', ' || coalesce(state, '') || ' ' || coalesce(zip, '') AS place,
        CASE WHEN city IS NOT NULL THEN status_date || ' ' || status_time END AS status_time
    FROM inquiries LEFT JOIN parcels USING (tracking_number)
)
SELECT message_id, tracking_number, template, status, place, status_time,
    '<div><p>Hello,</p>' || CASE WHEN template = 'not_found'
        THEN '<p>This parcel is unknown to the carrier. Please check the tracking number.</p>'
        ELSE '<p>Here is the latest that the carrier reports about your parcel.</p><ul>'
            || array_to_string(list_transform(
                ['Tracking number: ' || tracking_number, 'Status: ' || status,
                    'Last seen in: ' || place, 'As of: ' || status_time],
                lambda line: '<li>'
                    || replace(replace(replace(line, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                    || '</li>'
            ), '') || '</ul>'
    END || '</div>' || coalesce(html_body, '') AS reply
FROM facts
