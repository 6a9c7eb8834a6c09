SELECT s AS subclass, o AS superclass, parent.s IS NULL AS is_new
FROM ancestor LEFT JOIN parent USING (s, o) WHERE s <> o
