-- Values beyond the fences of their own machine.
SELECT reading_id, signal, machine_id, value,
       quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3,
       CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM ${signal_values}
WHERE machine_id IS NOT NULL AND value IS NOT NULL
WINDOW own AS (PARTITION BY machine_id, signal)
QUALIFY value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9
