-- Uses: api_ingest_job
SELECT * FROM api_ingest_job
