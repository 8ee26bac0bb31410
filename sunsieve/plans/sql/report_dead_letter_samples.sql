SELECT failed_step, errors, sample_errors AS examples FROM ${report_dead_letter_summary}
