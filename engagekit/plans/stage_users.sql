-- Base users: one row per directory record, renamed and typed.
SELECT
    CAST(activatedat AS DATE) AS activation_date,
    id AS user_id,
    firmid AS firm_id,
    firstname AS first_name,
    lastname AS last_name,
    email AS email_address,
    roletitle AS title,
    isactive AS is_active,
    isverified AS is_verified,
    isadmin AS is_admin,
    activatedat AS user_activated_at,
    lastloginat AS last_login_at,
    createdat AS sys_created_at,
    modifiedat AS sys_modified_at,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM app_users
