-- uses: distinct_sessions, distinct_requests
SELECT server, captured_at, session_id, request_id,
       coalesce(r.settings.language, s.settings.language) AS language,
       coalesce(r.settings.date_format, s.settings.date_format) AS date_format,
       coalesce(r.settings.date_first, s.settings.date_first) AS date_first,
       coalesce(r.settings.quoted_identifier, s.settings.quoted_identifier) AS quoted_identifier,
       coalesce(r.settings.arithabort, s.settings.arithabort) AS arithabort,
       coalesce(r.settings.ansi_null_dflt_on, s.settings.ansi_null_dflt_on) AS ansi_null_dflt_on,
       coalesce(r.settings.ansi_defaults, s.settings.ansi_defaults) AS ansi_defaults,
       coalesce(r.settings.ansi_warnings, s.settings.ansi_warnings) AS ansi_warnings,
       coalesce(r.settings.ansi_padding, s.settings.ansi_padding) AS ansi_padding,
       coalesce(r.settings.ansi_nulls, s.settings.ansi_nulls) AS ansi_nulls,
       coalesce(r.settings.concat_null_yields_null, s.settings.concat_null_yields_null) AS concat_null_yields_null,
       coalesce(r.settings.lock_timeout, s.settings.lock_timeout) AS lock_timeout,
       coalesce(r.settings.deadlock_priority, s.settings.deadlock_priority) AS deadlock_priority,
       coalesce(r.settings.row_count, s.settings.row_count) AS row_count,
       coalesce(r.transaction_isolation_level, s.transaction_isolation_level) AS transaction_isolation_level,
       command, host_process_id, group_id
FROM distinct_sessions s LEFT JOIN distinct_requests r USING (server, captured_at, session_id)
