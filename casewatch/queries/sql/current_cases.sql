SELECT case_id, person_id, employer_id, state, changed_at, changed_nanos FROM final_cases
