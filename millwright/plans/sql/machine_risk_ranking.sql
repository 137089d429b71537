-- Machines by the failure probability of their latest scored reading.
SELECT machine_id,
       row_number() OVER (ORDER BY probability_failure DESC, machine_id) AS risk_rank,
       reading_id, ts, probability_failure
FROM (SELECT * FROM ${score_reading_history}
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC) = 1)
