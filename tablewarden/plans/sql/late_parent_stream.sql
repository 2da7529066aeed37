SELECT appointment_id, patient_id, doctor_id, list_filter([
  CASE WHEN doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors) THEN 'doctor_id' END,
  CASE WHEN patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) THEN 'patient_id' END], lambda c: c IS NOT NULL) AS waiting_for
FROM appointments
