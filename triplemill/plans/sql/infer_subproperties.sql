WITH RECURSIVE broader(property, superproperty) AS (
    SELECT s, o FROM fact WHERE p = {rdfs:subPropertyOf}
    UNION SELECT property, o FROM broader JOIN fact ON p = {rdfs:subPropertyOf} AND s = superproperty
),
concluded(s, p, o) AS (
    SELECT property, {rdfs:subPropertyOf}, superproperty FROM broader WHERE property <> superproperty
    UNION
    SELECT s, superproperty, o FROM fact JOIN broader ON property = p
    WHERE property <> superproperty AND superproperty LIKE '<%'
)
SELECT concluded.*, fact.s IS NULL AS is_new FROM concluded LEFT JOIN fact USING (s, p, o)
