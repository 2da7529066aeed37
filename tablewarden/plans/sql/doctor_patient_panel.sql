-- doctor_patient_panel: DuckDB statement over the tables registered as views.
WITH d AS (SELECT DISTINCT doctor_id FROM doctors),
l AS (SELECT DISTINCT doctor_id, patient_id FROM patients_doctors WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL),
s AS (SELECT DISTINCT doctor_id, patient_id FROM appointments WHERE completed AND patient_id IS NOT NULL AND doctor_id IS NOT NULL),
u AS (SELECT * FROM s EXCEPT SELECT * FROM l)
SELECT d.doctor_id,
    (SELECT count(*) FROM l WHERE l.doctor_id = d.doctor_id)::BIGINT AS n_linked,
    (SELECT count(*) FROM s WHERE s.doctor_id = d.doctor_id)::BIGINT AS n_seen,
    (SELECT count(*) FROM u WHERE u.doctor_id = d.doctor_id)::BIGINT AS n_seen_unlinked
FROM d
