-- A table kept current delivery by delivery ends up the same as one built at once.
SELECT * FROM ${training_features}
