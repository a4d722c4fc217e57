SELECT visit_id, actual_minutes FROM ${timed_visits} WHERE NOT training
