WITH recorded AS (
    SELECT feed, batch_date, shard, lines_written AS recorded_lines
    FROM load_ledger
    QUALIFY row_number() OVER (PARTITION BY feed, batch_date, shard ORDER BY load_id DESC) = 1
), held AS (
    SELECT feed, batch_date, shard, count(*) AS held_lines, count(*) - count(DISTINCT line_no) AS repeated_lines
    FROM staged_lines
    GROUP BY ALL
)
SELECT feed, batch_date, shard, recorded_lines, coalesce(held_lines, 0) AS held_lines,
       coalesce(repeated_lines, 0) AS repeated_lines,
       coalesce(recorded_lines = coalesce(held_lines, 0), false)
           AND coalesce(repeated_lines, 0) = 0 AS complete
FROM recorded FULL JOIN held USING (feed, batch_date, shard)
