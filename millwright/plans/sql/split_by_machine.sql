-- Each training row's position in machine order, and its side of the hold-out.
SELECT reading_id, ts, machine_id, position, split FROM ${features_by_machine}
