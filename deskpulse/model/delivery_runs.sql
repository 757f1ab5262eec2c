-- The delivery log with each run date, and with the manifest read.
SELECT *,
       run_at::DATE AS run_date,
       coalesce(manifest <> '', false) AS has_manifest,
       coalesce(json_type(try_cast(manifest AS JSON)) = 'OBJECT', false) AS manifest_is_object,
       CASE WHEN json_type(try_cast(manifest AS JSON), '$.expected_case_rows') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(try_cast(manifest AS JSON) ->> '$.expected_case_rows' AS BIGINT)
       END AS expected_case_rows
FROM deliveries
