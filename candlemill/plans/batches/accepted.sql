-- The rows of the `batches` that pass the gate.
-- Uses: verdicts
SELECT * FROM batches WHERE batch_id IN (SELECT batch_id FROM verdicts WHERE verdicts.accepted)
