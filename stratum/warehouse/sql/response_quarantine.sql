-- uses: _responses
SELECT source, key, fetched_at, status, reason FROM _responses WHERE reason <> 'ok'
