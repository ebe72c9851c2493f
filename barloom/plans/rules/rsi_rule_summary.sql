SELECT * EXCLUDE (rule_id) FROM ${all_rule_summaries} WHERE rule_id = 'rsi'
