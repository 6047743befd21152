SELECT id, user_id, product, coalesce(u.is_click, feed.is_click) AS is_click,
    (SELECT count(DISTINCT update_id) FROM label_updates
        WHERE id = feed.id AND is_click IS NOT NULL) AS reports
FROM feed LEFT JOIN last_reports u USING (id)
