-- The readings that landed from a day before to a week after their date.
SELECT r.* FROM glucose_readings r JOIN glucose_export e USING (seq) WHERE e.landed_at::DATE - r.date BETWEEN -1 AND 7
