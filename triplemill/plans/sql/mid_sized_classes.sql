SELECT class_term, member_count, count(member) AS direct_count
FROM mid_sized LEFT JOIN typed USING (class_term)
GROUP BY ALL
