-- uses: capture_settings
SELECT server, captured_at,
       CASE WHEN (major, build) >= (13, 4000) THEN sql_memory_model = 2
            ELSE locked_page_allocations_kb > 0 END AS pages_locked,
       CASE WHEN pages_locked IS NULL THEN 'unknown'
            WHEN x64_version < 6 AND pages_locked THEN 'info_recommended'
            WHEN x64_version < 6 THEN 'warn_not_locked'
            WHEN x64_version >= 6 AND pages_locked THEN 'info_locked'
            ELSE 'ok' END AS locked_pages_verdict,
       CASE WHEN property['VirtualMachineType'] ILIKE 'none' AND property['HostPlatform'] ILIKE 'windows'
            THEN CASE WHEN property['BIOSVendor'] ILIKE 'hp' AND property['ProcessorNameString'] ILIKE '%xeon%e5%'
                      THEN 'warn_affected' ELSE 'ok' END
            ELSE 'not_applicable' END AS firmware_verdict
FROM (SELECT *, CASE WHEN property['Architecture'] ILIKE 'x64'
                     THEN TRY_CAST(property['OsVersion'] AS DOUBLE) END AS x64_version
      FROM capture_settings)
