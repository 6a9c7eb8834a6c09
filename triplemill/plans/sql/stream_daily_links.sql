SELECT make_timestamp(epoch_us(coalesce(stated_at, arrived_at)))::DATE AS link_day,
    s AS compound,
    count(DISTINCT o) AS publication_count,
    count(DISTINCT feed_id) AS message_count,
    count(DISTINCT feed_id) FILTER (WHERE arrived_at > stated_at + INTERVAL 24 HOUR) AS late_count
FROM triple_feed
WHERE p = {cito:isDiscussedBy}
GROUP BY ALL
