-- Subjects padded to 25 code points, and three fields joined by dashes.
WITH measured AS (
    SELECT *, greatest(25 - length(subject), 0) AS missing FROM mails
)
SELECT message_id,
    subject || repeat(' ', missing) AS left_aligned,
    repeat(' ', missing) || subject AS right_aligned,
    repeat('-', missing // 2) || subject || repeat('-', missing - missing // 2) AS centred,
    concat_ws('-', item_type, sender, subject) AS joined
FROM measured
