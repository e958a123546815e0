-- Per station: quality-control status counts and the failing share.
-- with: _flat_records, _observations
SELECT station_id, count(*) AS n_obs,
       count(*) FILTER (WHERE qc_status = 1) AS n_pass,
       count(*) FILTER (WHERE qc_status = 0) AS n_unchecked,
       count(*) FILTER (WHERE qc_status = -1) AS n_fail,
       count(*) FILTER (WHERE qc_status IS NULL) AS n_missing,
       count(*) FILTER (WHERE qc_status = -1) / count(*) AS fail_share
FROM observations
GROUP BY station_id
