SELECT row_order, source_order, l.parent_resource, user_principal, license_assignment_state,
    create_time, last_login_time, license_config
FROM {{license_rows}} l
ANTI JOIN {{revocation_cycle}} c
    ON c.outcome = 'revoked' AND c.parent_resource = l.parent_resource AND c.user_email = l.holder
