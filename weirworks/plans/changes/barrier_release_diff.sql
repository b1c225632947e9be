WITH compared AS (
    SELECT
        coalesce(a.dam_id, b.dam_id) AS dam_id,
        CASE WHEN a.dam_id IS NULL THEN 'added' WHEN b.dam_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        concat_ws(
            ',',
            CASE WHEN a.cap_mcm IS DISTINCT FROM b.cap_mcm THEN 'cap_mcm' END,
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.dam_name IS DISTINCT FROM b.dam_name THEN 'dam_name' END,
            CASE WHEN a.dis_avg_ls IS DISTINCT FROM b.dis_avg_ls THEN 'dis_avg_ls' END,
            CASE WHEN a.hyriv_id IS DISTINCT FROM b.hyriv_id THEN 'hyriv_id' END,
            CASE WHEN a.year_dam IS DISTINCT FROM b.year_dam THEN 'year_dam' END
        ) AS differing
    FROM (${../tidy/sentinel_to_null}) AS a
    FULL JOIN (${merge_barrier_edits}) AS b ON a.dam_id = b.dam_id
)
SELECT dam_id, change_kind, CASE WHEN change_kind = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change_kind <> 'changed' OR differing <> ''
