SELECT f.file_id, f.feed, f.batch_date,
       CAST(epoch_us(f.landed_at) - epoch_us(CAST(f.batch_date + 1 AS TIMESTAMP)) AS DOUBLE) / 3600e6 AS hours_late,
       EXISTS (SELECT 1 FROM feed_files g WHERE g.feed = f.feed AND g.shard = f.shard
               AND g.batch_date > f.batch_date AND g.landed_at < f.landed_at) AS out_of_order,
       EXISTS (SELECT 1 FROM feed_files g WHERE g.feed = f.feed AND g.shard = f.shard
               AND g.batch_date = f.batch_date AND g.delivery > f.delivery) AS redelivered
FROM feed_files f WHERE f.kind = 'increment'
