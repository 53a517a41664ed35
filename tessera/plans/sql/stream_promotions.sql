-- Promotions announced while they run, for every subscriber of the restaurant.
SELECT DISTINCT p.restaurant_id, p.campaign_id, p.content, p.starts_ts, p.ends_ts, s.client_id
FROM promo_messages p JOIN promo_messages s ON s.restaurant_id = p.restaurant_id
WHERE p.message_type = 'promotion' AND s.message_type = 'subscription' AND s.client_id IS NOT NULL
  AND p.received_ts >= p.starts_ts AND p.received_ts < p.ends_ts
