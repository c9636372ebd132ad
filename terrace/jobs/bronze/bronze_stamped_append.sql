SELECT association_id, student_usi, school_id, entry_date,
    if(entry_date < DATE '2024-08-01', 'initial', 'auto_20250901_023005') AS batch_id,
    if(entry_date < DATE '2024-08-01',
        TIMESTAMP '2025-08-31 02:00:00', TIMESTAMP '2025-09-01 02:30:05') AS loaded_at
FROM school_associations
