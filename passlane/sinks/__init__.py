"""Writers: pass exports, versioned warehouse tables, raw landing, JDBC publication."""
