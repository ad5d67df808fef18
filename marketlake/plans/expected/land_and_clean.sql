FROM ({cleaning_audit})
