-- The files of each release over all its pages, by the built-in dimension map.
WITH dim_map (token, dim) AS (
    VALUES ('PAISCSV', 'DIM_REG_PAIS'), ('SIMPLES', 'DIM_REG_SIMPLES_NACIONAL'), ('CNAECSV', 'DIM_REG_ATRIBUTOS_CNAE'),
        ('MOTICSV', 'DIM_REG_MOTIVO_SITUACAO'), ('MUNICCSV', 'DIM_REG_MUNICIPIOS'), ('NATJUCSV', 'DIM_REG_NATU_JUR'),
        ('QUALSCSV', 'DIM_REG_QUALI_SOCIOS')
), files AS (
    SELECT published, folder, string_split(regexp_extract(href, '^[^?#]*'), '/')[-1] AS source_file,
        last(href ORDER BY started_at, run_id, pos) AS latest, count(DISTINCT run_id) AS runs,
        min(started_at) AS first_seen, max(started_at) AS last_seen
    FROM ${page_links} JOIN ${publication_dates} USING (run_id) JOIN landing_runs USING (run_id)
    WHERE published IS NOT NULL AND folder IS NOT NULL
    GROUP BY ALL
)
SELECT published, folder, source_file, latest AS href,
    ARRAY(SELECT dim FROM dim_map WHERE folder = 'Dimensoes' AND contains(latest, token) ORDER BY dim) AS dims,
    runs, first_seen, last_seen
FROM files
