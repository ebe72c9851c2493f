SELECT * FROM ${flow_correlation_report}
