SELECT work_order_id, performed_at, machine_id, action, duration, success, technician, notes
FROM wo_checked
WHERE work_order_id < coalesce((SELECT min(work_order_id) FROM wo_checked
                                WHERE unreadable OR coalesce(raw_duration, '') = ''), 9223372036854775807)
