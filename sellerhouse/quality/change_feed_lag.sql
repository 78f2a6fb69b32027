WITH entries AS (
    SELECT DISTINCT update_id, exported_at::DATE AS export_date,
           count() OVER (PARTITION BY update_id) AS copies,
           (epoch_us(exported_at) - epoch_us(changed_at)) / 3.6e9 AS lag_hours,
           EXISTS (
               FROM order_updates AS other
               WHERE other.order_id = this.order_id AND other.exported_at < this.exported_at
                 AND (other.changed_at, other.update_id) > (this.changed_at, this.update_id)
           ) AS outdated
    FROM order_updates AS this
)
SELECT export_date, count() AS entry_count, sum(copies - 1)::BIGINT AS resent_copies,
       count() FILTER (outdated) AS outdated_entries, avg(lag_hours) AS avg_lag_hours,
       max(lag_hours) AS max_lag_hours
FROM entries GROUP BY ALL
