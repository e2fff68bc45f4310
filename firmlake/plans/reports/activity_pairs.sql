-- How often each two activities occur in the same establishment.
WITH carried AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, activity FROM ${establishment_activities}),
counted AS (SELECT *, count(*) OVER (PARTITION BY activity) AS carriers FROM carried),
pairs AS (
    SELECT a.activity AS activity_a, b.activity AS activity_b, count(*) AS together,
        a.carriers AS count_a, b.carriers AS count_b
    FROM counted a JOIN counted b USING (cnpj_basico, cnpj_ordem)
    WHERE a.activity < b.activity
    GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT (cnpj_basico, cnpj_ordem)) FROM carried) / (count_a * count_b) AS lift
FROM pairs
